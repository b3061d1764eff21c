"""Reading and writing warehouse tables.

Tables are Parquet. Writes replace a table (or, with ``replace_partitions``, only the
partitions present in the data) and report the rows counted while they were written, so no
table is computed or read again for its count.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One of the raw tables, stored as ``<raw_dir>/<name>.parquet``."""
    return spark.read.parquet(raw_dir.rstrip("/") + "/" + name + ".parquet")


def files_state(spark: SparkSession, folder: str) -> tuple:
    """Number of files below ``folder`` and a digest of their names, sizes and times; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def write_table(df: DataFrame, target: str, partition_by=None, replace_partitions: bool = False) -> int:
    """Replace the table at ``target`` (or only the partitions ``df`` holds) and return the
    number of rows written."""
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(target)
    return written.get["rows"]


def export_csv(df: DataFrame, target: str, sort_by, headings: dict = None) -> int:
    """Write ``df`` as one ordered CSV file with a header row and confirm its row count.

    Intended for aggregates (reports and extracts), whose size does not grow with the
    loan book: the rows are sorted inside a single partition so the file is in order.
    Returns the number of data rows, which equals both the rows read back and the rows of
    ``df``; a mismatch raises.
    """
    expected = df.count()
    headings = headings or {}
    out = df.select(*[F.col(c).alias(headings.get(c, c)) for c in df.columns])
    sort_by = [_rename_sort(s, headings) for s in sort_by]
    (out.repartition(1).sortWithinPartitions(*sort_by)
     .write.mode("overwrite").option("header", True).csv(target))
    written = df.sparkSession.read.option("header", True).csv(target).count()
    if written != expected:
        raise RuntimeError(f"{target}: wrote {written} rows, expected {expected}")
    return written


def _rename_sort(s, headings):
    if isinstance(s, tuple):
        name, ascending = s
        c = F.col(headings.get(name, name))
        return c.asc() if ascending else c.desc()
    return F.col(headings.get(s, s))
