"""Dealing documents into shards that all have the corpus's mixture of sources."""

from pyspark.sql import DataFrame, Window, functions as F

from loanbook.llm.storage import shielded, stored

#: Rows are ranked within hash buckets and added up over buckets, so no task holds a source.
BUCKETS = 4096


@shielded("stratum", "row_id")
def interleave(docs: DataFrame, stratum: str, row_id: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows are shuffled within their stratum by a seeded hash of ``row_id``. The row of rank r
    among n gets the fraction (r - 1/2) / n, all rows are put in order of that fraction, and the
    order is cut into shards whose row counts differ by one at most. So every shard has each
    stratum in proportion, and a prefix of a shard has it too. A null stratum is a stratum of
    its own; repeated rows are dealt like any others; an empty table stays empty.

    No window covers more than one of ``BUCKETS`` equal parts: ranks inside a bucket are
    completed by the counts of the buckets before it. All columns of ``docs`` are kept.
    """
    key = F.coalesce(F.col(stratum).cast("string"), F.lit("\0"))
    mixed = F.xxhash64(F.lit(seed), F.col(row_id))
    ranked = docs.withColumns({"_key": key, "_hash": mixed,
                               "_bucket": F.shiftrightunsigned(mixed, 52).cast("int")})

    counts = ranked.groupBy("_key", "_bucket").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy("_key")
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select("_key", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                                  F.sum("_rows").over(whole).alias("_n")), "stratum-counts")

    # rows whose fraction lies below part / BUCKETS, over all strata, in whole numbers
    below = F.expr(f"(2 * _n * _part + {BUCKETS} - 1) div (2 * {BUCKETS})")
    starts = (counts.groupBy("_key").agg(F.max("_n").alias("_n"))
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))))
              .groupBy("_part").agg(F.sum(below).alias("_first"), F.sum("_n").alias("_total")))

    in_bucket = Window.partitionBy("_key", "_bucket").orderBy(F.shiftrightunsigned("_hash", 1), row_id)
    ranked = (ranked.join(counts, ["_key", "_bucket"])
              .withColumn("_rank", F.row_number().over(in_bucket) + F.col("_before"))
              .withColumn("_part", F.expr(f"((2 * _rank - 1) * {BUCKETS}) div (2 * _n)").cast("int")))
    in_part = Window.partitionBy("_part").orderBy((2 * F.col("_rank") - 1) / F.col("_n"), "_key", "_rank")
    return (ranked.join(stored(starts, "part-starts"), "_part")
            .withColumn("_place", F.row_number().over(in_part) - 1 + F.col("_first"))
            .withColumn("shard", F.expr(f"(_place * {shards}) div _total").cast("int"))
            .withColumn("slot", F.expr(f"_place - (shard * _total + {shards} - 1) div {shards}"))
            .select(*docs.columns, "shard", "slot"))
