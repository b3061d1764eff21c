"""Alerts from the servicing feed: a loan's first default, and the end of each delinquency episode.

Each micro-batch is stored like that of the streamed performance table. Then the loans it touches are judged
anew on all their months so far, and their alerts are written as one folder per batch. A loan's latest
batch has all its alerts, so a late row can move, change or withdraw an earlier one, and a batch that
is replayed after a failure replaces its own folder.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanbook.operators import panel, portfolio
from loanbook.streaming import performance_upsert


def find_alerts(performance: DataFrame, default_months: int = 3) -> DataFrame:
    """Alerts of typed performance rows, one per loan and month: ``loan_id``, ``event``, ``event_month``, ``outcome``."""
    months = (performance.transform(panel.with_hardship_flags).transform(panel.with_bucket)
              .transform(lambda d: panel.with_first_default(d, default_months))
              .withColumn("is_default_before_first_payment", F.lit(False)))  # early defaults raise alerts too
    defaults = months.where("reporting_month = default_month").select(
        "loan_id", F.lit("Default").alias("event"), F.col("reporting_month").alias("event_month"), F.col("delinquency_bucket").alias("outcome"))
    ended = portfolio.delinquency_runs(months).where("next_reporting_month is not null").select(
        "loan_id", F.lit("Episode ended").alias("event"), F.col("next_reporting_month").alias("event_month"), portfolio.ended_as().alias("outcome"))
    return defaults.unionByName(ended)


def _write_alerts(root: str, default_months: int):
    store_rows = performance_upsert.write_batch(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_rows(batch, batch_id)
        spark = batch.sparkSession
        loans = spark.read.parquet(f"{root}/batches/batch_id={batch_id}").select("loan_id").distinct()
        alerts = (find_alerts(performance_upsert.current(spark, root, loans), default_months)
                  .groupBy("loan_id").agg(F.collect_list(F.struct("event", "event_month", "outcome")).alias("alerts")))
        with performance_upsert.enough_tasks(spark, root):
            loans.join(alerts, "loan_id", "left").write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
    return write


def current(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last micro-batch."""
    loans = spark.read.parquet(f"{root}/alerts").groupBy("loan_id").agg(F.max_by(F.struct("alerts"), "batch_id").alias("last"))
    return loans.select("loan_id", F.inline("last.alerts"))


def run(spark: SparkSession, source: str, root: str, default_months: int = 3, max_files_per_trigger: int = None) -> DataFrame:
    """Consume everything available at ``source`` (Parquet files of raw performance rows) and return the alerts."""
    performance_upsert.start(spark, source, root, max_files_per_trigger=max_files_per_trigger,
                             write=_write_alerts(root, default_months)).awaitTermination()
    return current(spark, root)
