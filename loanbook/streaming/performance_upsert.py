"""Streaming upsert of performance rows into a keyed performance table.

Raw performance rows arrive as Parquet files. Each micro-batch is typed exactly as the
batch staging types it; rows without a loan or month key go to a quarantine table, and the
rest are written as one immutable batch folder of the target (``batch_id=N``), replaced
whole if the batch is replayed after a failure. The current table is the latest row per
(loan_id, reporting_month) over all batches: a later batch wins, and within a batch the
row of the later file (by time, then path) or further down the file wins. That merge-on-read is one keyed aggregation, so an
upsert never rewrites the whole table.

When batches pile up, ``compact`` folds them into a snapshot. A manifest lists each snapshot with the last
batch it holds, in one small file written last; from then on readers take the snapshot and only newer batches.

Progress lives in the stream's checkpoint folder, so a stopped job restarts where it left
off without losing or doubling rows.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from loanbook.layouts import raw_schema
from loanbook.operators.staging import STAGE_PERFORMANCE_SQL, stage_performance
from loanbook.plans.session import tasks_by_size

KEY = ["loan_id", "reporting_month"]


def write_batch(root: str):
    """Stores a micro-batch of raw rows under its number."""
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = stage_performance(batch, keep=["_seq"])
        keyed = F.col("loan_id").isNotNull() & F.col("reporting_month").isNotNull()
        (typed.where(~keyed).drop("_seq").write.mode("overwrite")
         .parquet(f"{root}/quarantine/batch_id={batch_id}"))
        (typed.where(keyed).write.mode("overwrite")
         .parquet(f"{root}/batches/batch_id={batch_id}"))
    return write


def start(spark: SparkSession, source: str, root: str, pattern: str = None, checkpoint: str = None,
          max_files_per_trigger: int = None, write=None):
    """Start the stream from the Parquet files in ``source`` (a folder, or a glob of files and
    folders), those whose name matches ``pattern`` if given, into the folder ``root``.
    ``write`` takes each micro-batch and its number in place of ``write_batch``."""
    reader = spark.readStream.schema(raw_schema("performance"))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return (reader.parquet(source).select("*", arrival.alias("_seq")).writeStream
            .foreachBatch(write or write_batch(root))
            .option("checkpointLocation", checkpoint or f"{root}/_progress")
            .trigger(availableNow=True)
            .start())


def current(spark: SparkSession, root: str, loans: DataFrame = None) -> DataFrame:
    """The target table: the latest row of each key over the newest snapshot and all batches after it.
    With ``loans``, only the rows of these."""
    return _merged(spark, root, loans=loans).drop("batch_id")


def _merged(spark, root, until=None, loans=None):
    """The latest row of each key, from batches up to ``until`` if given."""
    batches = spark.read.parquet(f"{root}/batches")
    if until is not None:
        batches = batches.where(F.col("batch_id") <= until)
    folded = _folded(spark, root)
    if folded is not None:
        snapshot = spark.read.parquet(f"{root}/snapshots/until={folded}").withColumn("batch_id", F.lit(folded))
        batches = batches.where(F.col("batch_id") > folded).unionByName(snapshot, allowMissingColumns=True)
    if loans is not None:
        batches = batches.join(loans, "loan_id", "left_semi")
    cols = [c for c in batches.columns if c != "_seq"]
    latest = batches.groupBy(*KEY).agg(F.max_by(F.struct(*cols), F.struct("batch_id", "_seq")).alias("row"))
    return latest.select("row.*")


def _folded(spark, root):
    """The last batch in the newest listed snapshot; None without a snapshot."""
    try:
        return spark.read.parquet(f"{root}/manifest").agg(F.max("until")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def enough_tasks(spark: SparkSession, root: str):
    """Inside the block, tables made from the target are written by as many tasks as can sort its rows in memory."""
    return tasks_by_size(spark, spark.read.parquet(f"{root}/batches").count())


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine")


def run(spark: SparkSession, source: str, root: str, pattern: str = None, checkpoint: str = None) -> DataFrame:
    """Consume everything available at ``source`` and return the upserted table."""
    query = start(spark, source, root, pattern, checkpoint)
    query.awaitTermination()
    return current(spark, root)


def compact(spark: SparkSession, root: str) -> int:
    """Fold all batches written so far into a new snapshot; returns the last batch it holds.

    Call it between runs of the stream. If it stops before the snapshot is listed, readers go on as before.
    Batches and older snapshots stay, for readers that still use them; delete them when none does.
    """
    until = spark.read.parquet(f"{root}/batches").agg(F.max("batch_id")).first()[0]
    if until is not None and until != _folded(spark, root):
        with enough_tasks(spark, root):
            _merged(spark, root, until).drop("batch_id").write.mode("overwrite").parquet(f"{root}/snapshots/until={until}")
        _list_snapshot(spark, root, until)
    return until


def _list_snapshot(spark, root, until):
    spark.createDataFrame([(until,)], "until int").coalesce(1).write.mode("append").parquet(f"{root}/manifest")


# Reference SQL (DuckDB): after the whole raw table is consumed, the target holds each keyed
# typed row once (rows equal in key are copies, so arrival order does not matter).
STREAM_PERFORMANCE_UPSERT_SQL = (f"SELECT DISTINCT * FROM ({STAGE_PERFORMANCE_SQL}) "
                                 f"WHERE loan_id IS NOT NULL AND reporting_month IS NOT NULL")
