"""Jobs that write: the warehouse build, the back-test publication and the BI export.

Each job replaces what it writes, in dependency order, so a rerun (also after a stop part
way) rebuilds the same tables from the raw tables.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanbook.operators import extracts, forecast, panel, portfolio, quality, scorecard, staging
from loanbook.plans.session import store, store_by_loan
from loanbook.sources.tables import export_csv, write_table

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ["originations", "performance", "panel", "loans", "curves", "rolls", "transitions",
                    "episodes"]


def build_warehouse(spark: SparkSession, orig_raw: DataFrame, perf_raw: DataFrame, target: str,
                    default_months: int = 3, max_mob: int = 360, panel_buckets: int = None,
                    fail_on_error: bool = False) -> DataFrame:
    """Rebuild the eight warehouse tables under ``target`` and run the data checks.

    Returns one row per table with its stored row count. The quality report is stored as
    ``quality_report`` and logged by severity; with ``fail_on_error`` an error-level check
    raises after everything is written.
    """
    root = target.rstrip("/")
    counts = {}
    originations = staging.stage_originations(orig_raw)
    performance = staging.stage_performance(perf_raw)
    counts["originations"] = write_table(originations, f"{root}/originations")
    counts["performance"] = write_table(performance, f"{root}/performance")
    originations = spark.read.parquet(f"{root}/originations")
    performance = spark.read.parquet(f"{root}/performance")

    # The panel is stored once, bucketed by loan, and all five portfolio tables read it.
    built = panel.panel_from_typed(performance, originations, default_months)
    stored_panel = store_by_loan(built, f"{root}/panel", panel_buckets, counts["performance"])
    counts["panel"] = stored_panel.count()

    origs = originations.dropDuplicates()
    counts["loans"] = write_table(portfolio.loan_dimension(origs, stored_panel), f"{root}/loans")
    loans = spark.read.parquet(f"{root}/loans")
    windows = portfolio.observation_windows(loans, stored_panel)
    counts["curves"] = write_table(portfolio.vintage_curves(windows, max_mob), f"{root}/curves")
    pairs = portfolio.month_pairs(stored_panel)
    counts["rolls"] = write_table(portfolio.roll_rates(pairs), f"{root}/rolls")
    counts["transitions"] = write_table(portfolio.state_transitions(pairs), f"{root}/transitions")
    counts["episodes"] = write_table(portfolio.delinquency_episodes(stored_panel), f"{root}/episodes")

    tables = {name: (stored_panel if name == "panel" else spark.read.parquet(f"{root}/{name}"))
              for name in WAREHOUSE_TABLES}
    report = quality.quality_report(
        quality.check_not_null(tables), quality.check_unique(tables), quality.check_accepted_values(tables),
        quality.check_relationship(tables["performance"], tables["originations"]),
        quality.check_early_default(tables["panel"]), quality.check_status_codes(tables["performance"]),
        quality.check_episode_outcomes(tables["episodes"], tables["panel"]),
        quality.check_default_order(tables["panel"]), quality.check_activity_after_exit(tables["panel"]))
    write_table(report, f"{root}/quality_report")
    report = spark.read.parquet(f"{root}/quality_report")
    summary = report.groupBy("status").agg(F.count(F.lit(1)).alias("checks")).collect()
    log.info("data checks by status: %s", {r.status: r.checks for r in summary})
    if fail_on_error:
        quality.raise_on_errors(report)
    return spark.createDataFrame([(t, counts[t]) for t in WAREHOUSE_TABLES], "table_name string, rows bigint")


def publish_backtest(backtest: DataFrame, target: str) -> DataFrame:
    """Replace the stored back-test table and its CSV under ``target``; return the table.

    The median errors of both versions are logged as ``backtest_accuracy`` computes them.
    """
    spark = backtest.sparkSession
    root = target.rstrip("/")
    write_table(backtest, f"{root}/markov_backtest")
    stored = spark.read.parquet(f"{root}/markov_backtest")
    export_csv(stored, f"{root}/markov_backtest_csv", [("cutoff_month", True)])
    for r in forecast.backtest_accuracy(stored).collect():
        log.info("%s: %s back-tests, median |error| v1 %s, v2 %s", r.scope, r.back_tests,
                 r.median_abs_error_v1, r.median_abs_error_v2)
    return stored


def publish_backtest_excl_forbearance(result: DataFrame, backtest: DataFrame, target: str) -> DataFrame:
    """Replace the stored back-test without forbearance under ``target`` and return it. Its median error is
    stored and logged beside those of the other two versions, over the same cut-offs."""
    spark = result.sparkSession
    root = target.rstrip("/")
    write_table(result, f"{root}/backtest")
    stored = spark.read.parquet(f"{root}/backtest")
    errors = backtest.select("cutoff_month", "error_pct_v1", "error_pct_v2").join(stored, "cutoff_month")
    write_table(errors.agg(F.count("error_pct").alias("back_tests"), *[
        F.median(F.abs(error)).alias(f"median_abs_{error}") for error in ("error_pct_v1", "error_pct_v2", "error_pct")]),
        f"{root}/accuracy")
    log.info("back-test without forbearance: %s", spark.read.parquet(f"{root}/accuracy").first().asDict())
    return stored


def publish_scorecard(observations: DataFrame, target: str, learn_until: str = scorecard.LEARN_UNTIL) -> DataFrame:
    """Learn a scorecard from the cut-offs up to ``learn_until``, store its weights under ``target`` and
    return the scores of all later observations; how well they rank back-test loans is stored and logged."""
    spark = observations.sparkSession
    root = target.rstrip("/")
    observations = store(observations, "scorecard-observations")
    early = F.col("cutoff_month") <= F.lit(learn_until).cast("date")
    write_table(scorecard.learn_scorecard(observations.where(early)), f"{root}/weights")
    scored = scorecard.score_loans(observations.where(~early), spark.read.parquet(f"{root}/weights"))
    write_table(scorecard.ranking_quality(scored), f"{root}/ranking_quality")
    for r in spark.read.parquet(f"{root}/ranking_quality").collect():
        log.info("scorecard: %s back-test loans, %s defaults, %s of pairs ranked right", r.loans, r.defaults, r.ranked_right)
    return scored


def export_bi_extracts(extract_frames: dict, target: str) -> DataFrame:
    """Write each extract as an ordered CSV file with headers; return rows per file."""
    spark = next(iter(extract_frames.values())).sparkSession
    rows = []
    for name in ["vintage_curves", "roll_rates", "episode_outcomes", "forecast_backtest"]:
        df = store(extract_frames[name], name)
        written = export_csv(df, f"{target.rstrip('/')}/{name}", extracts.SORT_KEYS[name],
                             extracts.HEADINGS[name])
        rows.append((name, written))
    return spark.createDataFrame(rows, "extract string, rows bigint")
