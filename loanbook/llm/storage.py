"""Shared folders for intermediate tables and for the files the operators write."""

import functools
import inspect
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name, as a full URI, in the storage that all executors share.

    That is the session's ``spark.checkpoint.dir``; a session without one uses its warehouse.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}")
    uri = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: later steps neither recompute it nor
    need the executors that made it."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shielded(*parameters: str):
    """For operators that name columns of their own with a leading "_": columns of the table that start so too
    get other names while the operator works. ``parameters`` are those of its arguments that name columns."""
    def decorate(operator):
        @functools.wraps(operator)
        def run(*args, **options):
            call = inspect.signature(operator).bind(*args, **options)
            call.apply_defaults()
            table = next(iter(call.arguments))
            aside = {c: f"column {i}" for i, c in enumerate(call.arguments[table].columns) if c.startswith("_")}
            call.arguments[table] = call.arguments[table].withColumnsRenamed(aside)
            call.arguments |= {p: aside.get(call.arguments[p], call.arguments[p]) for p in parameters}
            return operator(*call.args, **call.kwargs).withColumnsRenamed({new: old for old, new in aside.items()})
        return run
    return decorate


def keyed(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df``, stored with a key that no two rows share, and the name of the key's column."""
    key = "row"
    while key in df.columns:
        key += "_"
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key


def content_key(*columns: str) -> Column:
    """A key that only rows with equal values in ``columns`` share; a null counts as empty."""
    return F.concat(*[F.md5(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary")) for c in columns])


def without(df: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in the only column of ``unwanted``."""
    unwanted = unwanted.toDF("_unwanted_key").distinct()
    return df.join(stored(unwanted, "unwanted"), key == F.col("_unwanted_key"), "left_anti")
