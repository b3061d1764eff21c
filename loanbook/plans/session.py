"""Session-level settings the jobs rely on, and the tables they store between steps.

Both locations must be shared storage on a cluster. The folder of intermediate tables comes
from the session (``spark.checkpoint.dir``), or lies in its warehouse.
"""

import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "loanbook.output.dir"
DEFAULT_MONTHS_CONF = "loanbook.default.months"
#: A task can sort about this many monthly rows, with all their columns, in memory.
ROWS_PER_TASK = 500_000


def default_months(spark: SparkSession) -> int:
    """Months late at which a loan counts as defaulted: 3 unless the session sets it."""
    return int(spark.conf.get(DEFAULT_MONTHS_CONF, "3"))


def _new_folder(spark: SparkSession, name: str) -> str:
    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stored")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The result survives the loss of executors, and its readers scan only the columns and
    row groups that they need.
    """
    path = _new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """The session has these settings inside the block, and its own again after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def tasks_by_size(spark: SparkSession, rows: int, least: int = None):
    """Inside the block, tables are written with enough tasks to sort ``rows`` monthly rows in memory.

    Gives the number of tasks, a multiple of ``least`` (by default the session's own number). If the session's
    suffice, nothing changes; otherwise its settings are others for the length of the block.
    """
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = least or own
    tasks = least * max(1, -(-rows // (least * ROWS_PER_TASK)))
    with settings(spark, {} if tasks <= max(own, least) else {
            "spark.sql.shuffle.partitions": tasks, "spark.sql.files.minPartitionNum": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield tasks


def store_by_loan(df: DataFrame, path: str = None, buckets: int = None, rows: int = 0) -> DataFrame:
    """Like ``store``, bucketed by ``loan_id``: work per loan on the result needs no shuffle.

    With ``rows``, the number of rows that ``df`` is made from, buckets stay small enough to be sorted in memory.
    ``path`` is replaced; without one a new folder is made. Spark keeps bucketing in the
    catalog, so the table gets an entry of its own there, which goes again once the table
    is resolved; its files stay.
    """
    spark = df.sparkSession
    table = f"loanbook_{uuid.uuid4().hex}"
    with tasks_by_size(spark, rows, buckets) as tasks:
        (df.write.mode("overwrite").format("parquet").option("path", path or _new_folder(spark, "by-loan"))
         .bucketBy(buckets or tasks, "loan_id").sortBy("loan_id", "reporting_month").saveAsTable(table))
    result = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return result


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's stored tables and files.

    ``loanbook.output.dir`` if the session sets it, else a ``loanbook`` folder in the
    session's warehouse directory.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loanbook"
    return base.rstrip("/") + "/" + name


def source_output_dir(spark: SparkSession, name: str, raw_dir: str) -> str:
    """Output folder of a job for one source folder.

    Jobs that keep state between runs (the stream's progress, loaded deliveries) must not
    mix two sources, so each source folder gets its own subfolder, named by a digest of
    its path.
    """
    digest = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_dir(spark, f"{name}/{digest}")


def local_path(path: str) -> str:
    """Plain file-system path of a ``file:`` URI (other paths unchanged)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
