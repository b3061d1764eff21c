"""Entry points: each job takes a Spark session and the folder of the raw tables.

A job returns the DataFrame its table holds. Jobs share one ``Warehouse`` per session and
folder, so the panel and the portfolio tables are built once however many jobs run.
Jobs that write use an output folder per job and source folder
(``loanbook.plans.session.source_output_dir``).
"""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import (allowance, drift, drivers, extracts, forecast, intervals, panel, portfolio, profiles,
                                quality, reports, risk, scorecard, staging)
from loanbook.plans import pipeline
from loanbook.plans.session import source_output_dir, store
from loanbook.plans.warehouse import warehouse
from loanbook.sources import tapes
from loanbook.streaming import credit_alerts, performance_upsert


def _w(spark: SparkSession, raw_dir: str):
    return warehouse(spark, raw_dir)


# Typing.
def parse_months(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return staging.parse_months(w.orig_raw, w.perf_raw)


def clean_numerics(spark, raw_dir) -> DataFrame:
    return staging.clean_numerics(_w(spark, raw_dir).orig_raw)


def decode_codes(spark, raw_dir) -> DataFrame:
    return staging.decode_codes(_w(spark, raw_dir).orig_raw)


def parse_delinquency(spark, raw_dir) -> DataFrame:
    return staging.parse_delinquency(_w(spark, raw_dir).perf_raw)


def stage_originations(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).originations


def stage_performance(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).performance


# Panel.
def _panel_view(spark, raw_dir, *cols) -> DataFrame:
    return _w(spark, raw_dir).panel.select(*cols)


def months_on_book(spark, raw_dir) -> DataFrame:
    return _panel_view(spark, raw_dir, "loan_id", "reporting_month", "vintage_year", "first_payment_month",
                       "months_on_book")


def flag_hardship(spark, raw_dir) -> DataFrame:
    return panel.flag_hardship(_w(spark, raw_dir).perf_raw)


def delinquency_bucket(spark, raw_dir) -> DataFrame:
    return panel.delinquency_bucket(_w(spark, raw_dir).perf_raw)


def first_default(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return panel.first_default(w.perf_raw, w.default_months)


def credit_state(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return panel.credit_state(w.perf_raw, w.default_months)


def default_events(spark, raw_dir) -> DataFrame:
    return _panel_view(spark, raw_dir, "loan_id", "reporting_month", "is_default_event",
                       "is_default_event_excl_forbearance", "is_default_before_first_payment")


def loan_months(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).panel.select(*panel.PANEL_COLUMNS)


# Portfolio tables.
def loan_history(spark, raw_dir) -> DataFrame:
    return portfolio.loan_history(_w(spark, raw_dir).panel)


def risk_bands(spark, raw_dir) -> DataFrame:
    return portfolio.risk_bands(_w(spark, raw_dir).origs)


def loan_dimension(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).loans


def observation_windows(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).windows


def vintage_curves(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).curves


def month_pairs(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).pairs


def roll_rates(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).rolls


def state_transitions(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).transitions


def delinquency_runs(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).runs


def delinquency_episodes(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).episodes


# Forecast.
def backtest_cutoffs(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).cutoffs


def trailing_transitions(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).trailing


def transition_matrix(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).matrices


def segment_matrices(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).segments


def starting_population(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).start


def project_states(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).projection


def forecast_pooled(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).forecast_v1


def forecast_by_vintage(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).forecast_v2


def markov_backtest(spark, raw_dir) -> DataFrame:
    """The back-test, stored as a table and a CSV file in the ``backtest`` output folder."""
    return pipeline.publish_backtest(_w(spark, raw_dir).backtest, source_output_dir(spark, "backtest", raw_dir))


def backtest_accuracy(spark, raw_dir) -> DataFrame:
    return forecast.backtest_accuracy(_w(spark, raw_dir).backtest)


def backtest_excl_forbearance(spark, raw_dir) -> DataFrame:
    """The back-test without forbearance, stored in the ``backtest_excl_forbearance`` output folder with its accuracy."""
    w = _w(spark, raw_dir)
    result = forecast.backtest_excl_forbearance(w.panel, w.loans, w.cutoffs, w.trailing, w.matrices, w.horizon, w.min_obs,
                                                w.default_months)
    return pipeline.publish_backtest_excl_forbearance(result, w.backtest,
                                                      source_output_dir(spark, "backtest_excl_forbearance", raw_dir))


def forecast_intervals(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return intervals.forecast_intervals(w.pairs, w.cutoffs, w.start, w.forecast_v1, w.horizon, w.lookback, w.default_months)


# Reports.
def vintage_milestones(spark, raw_dir) -> DataFrame:
    return reports.vintage_milestones(_w(spark, raw_dir).curves)


def default_by_score_band(spark, raw_dir) -> DataFrame:
    return reports.default_by_score_band(_w(spark, raw_dir).curves)


def roll_rate_matrix(spark, raw_dir) -> DataFrame:
    return reports.roll_rate_matrix(_w(spark, raw_dir).rolls)


def roll_rates_by_year(spark, raw_dir) -> DataFrame:
    return reports.roll_rates_by_year(_w(spark, raw_dir).rolls)


def episodes_by_forbearance(spark, raw_dir) -> DataFrame:
    return reports.episodes_by_forbearance(_w(spark, raw_dir).episodes)


def episodes_by_peak(spark, raw_dir) -> DataFrame:
    return reports.episodes_by_peak(_w(spark, raw_dir).episodes)


def repeat_delinquency(spark, raw_dir) -> DataFrame:
    return reports.repeat_delinquency(_w(spark, raw_dir).episodes)


def blended_curve(spark, raw_dir) -> DataFrame:
    return reports.blended_curve(_w(spark, raw_dir).curves)


def cure_timing(spark, raw_dir) -> DataFrame:
    """Per peak bucket: cured episodes, how many turned delinquent again and how soon."""
    return reports.cure_timing(_w(spark, raw_dir).episodes)


def loss_severity(spark, raw_dir) -> DataFrame:
    """Loss exits by vintage and exit code: balances, proceeds, expenses and loss severity."""
    w = _w(spark, raw_dir)
    return reports.loss_severity(w.loans, w.performance)


def servicer_benchmark(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return reports.servicer_benchmark(w.pairs, w.performance)


# BI extracts.
def extract_vintage_curves(spark, raw_dir) -> DataFrame:
    return extracts.extract_vintage_curves(_w(spark, raw_dir).curves)


def extract_roll_rates(spark, raw_dir) -> DataFrame:
    return extracts.extract_roll_rates(_w(spark, raw_dir).rolls)


def extract_episode_outcomes(spark, raw_dir) -> DataFrame:
    return extracts.extract_episode_outcomes(_w(spark, raw_dir).episodes)


def extract_backtest(spark, raw_dir) -> DataFrame:
    return extracts.extract_backtest(_w(spark, raw_dir).backtest)


def export_bi_extracts(spark, raw_dir) -> DataFrame:
    """The four extracts as CSV files in the ``bi_extracts`` output folder."""
    return pipeline.export_bi_extracts(_w(spark, raw_dir).extracts(), source_output_dir(spark, "bi_extracts", raw_dir))


# Profiles.
def profile_vintages(spark, raw_dir) -> DataFrame:
    return profiles.profile_vintages(_w(spark, raw_dir).panel)


def profile_status_codes(spark, raw_dir) -> DataFrame:
    return profiles.profile_status_codes(_w(spark, raw_dir).performance)


def profile_exit_codes(spark, raw_dir) -> DataFrame:
    return profiles.profile_exit_codes(_w(spark, raw_dir).performance)


def profile_assistance(spark, raw_dir) -> DataFrame:
    return profiles.profile_assistance(_w(spark, raw_dir).performance)


def profile_raw_flags(spark, raw_dir) -> DataFrame:
    return profiles.profile_raw_flags(_w(spark, raw_dir).perf_raw)


def profile_reo_duration(spark, raw_dir) -> DataFrame:
    return profiles.profile_reo_duration(_w(spark, raw_dir).panel)


def profile_forbearance(spark, raw_dir) -> DataFrame:
    return profiles.profile_forbearance(_w(spark, raw_dir).panel)


def profile_default_rates(spark, raw_dir) -> DataFrame:
    return profiles.profile_default_rates(_w(spark, raw_dir).panel)


# Data checks.
def check_not_null(spark, raw_dir) -> DataFrame:
    return quality.check_not_null(_w(spark, raw_dir).tables())


def check_unique(spark, raw_dir) -> DataFrame:
    return quality.check_unique(_w(spark, raw_dir).tables())


def check_accepted_values(spark, raw_dir) -> DataFrame:
    return quality.check_accepted_values(_w(spark, raw_dir).tables())


def check_relationship(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return quality.check_relationship(w.performance, w.originations)


def check_early_default(spark, raw_dir) -> DataFrame:
    return quality.check_early_default(_w(spark, raw_dir).panel)


def check_status_codes(spark, raw_dir) -> DataFrame:
    return quality.check_status_codes(_w(spark, raw_dir).performance)


def check_episode_outcomes(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return quality.check_episode_outcomes(w.episodes, w.panel)


def check_default_order(spark, raw_dir) -> DataFrame:
    return quality.check_default_order(_w(spark, raw_dir).panel)


def check_activity_after_exit(spark, raw_dir) -> DataFrame:
    return quality.check_activity_after_exit(_w(spark, raw_dir).panel)


def quality_report(spark, raw_dir) -> DataFrame:
    return _w(spark, raw_dir).quality_report()


# Risk studies.
def portfolio_rollforward(spark, raw_dir) -> DataFrame:
    return risk.portfolio_rollforward(_w(spark, raw_dir).panel)


def competing_risks(spark, raw_dir) -> DataFrame:
    return risk.competing_risks(_w(spark, raw_dir).loans)


def default_definition_study(spark, raw_dir) -> DataFrame:
    return risk.default_definition_study(_w(spark, raw_dir).panel)


def stress_test_losses(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return risk.stress_test_losses(w.panel, w.loans, w.performance, w.cutoffs, w.matrices, w.horizon, w.default_months)


def lifetime_losses(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return allowance.lifetime_losses(w.panel, w.performance, w.cutoffs, w.trailing, w.matrices,
                                     risk.loss_severity_rate(w.performance), w.min_obs, w.default_months)


def default_drivers(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return drivers.default_drivers(portfolio.month_pairs(w.panel, keep=["months_on_book"]), w.default_months)


def underwriting_drift(spark, raw_dir) -> DataFrame:
    return drift.underwriting_drift(_w(spark, raw_dir).origs)


def default_scorecard(spark, raw_dir) -> DataFrame:
    """Learn and store a default scorecard; return the scores of later cut-offs and of today's live loans."""
    w = _w(spark, raw_dir)
    observations = scorecard.scorecard_observations(w.panel, w.loans, w.cutoffs, w.horizon, w.default_months)
    return pipeline.publish_scorecard(observations, source_output_dir(spark, "default_scorecard", raw_dir))


# Tape ingest.
def read_tape(spark, raw_dir) -> DataFrame:
    return tapes.read_tape(_w(spark, raw_dir).tape_lines)


def load_vintages(spark, raw_dir) -> DataFrame:
    return tapes.load_vintages(_w(spark, raw_dir).tape_lines)


def check_layout(spark, raw_dir) -> DataFrame:
    return tapes.check_layout(_w(spark, raw_dir).tape_lines)


def check_vintage_pairs(spark, raw_dir) -> DataFrame:
    return tapes.check_vintage_pairs(_w(spark, raw_dir).tape_lines)


def load_tapes(spark, raw_dir) -> DataFrame:
    """Load every delivery of the tape lines into raw tables in the ``tape_load`` output
    folder; returns the per-file report (rejected deliveries write nothing)."""
    result = tapes.load_tapes(_w(spark, raw_dir).tape_lines, source_output_dir(spark, "tape_load", raw_dir))
    return result.report.select("source_file", "kind", "vintage_year", "lines", "bad_lines", "accepted")


# Streaming and pipeline.
def stream_performance_upsert(spark, raw_dir) -> DataFrame:
    """Stream the raw performance table into a keyed performance table that survives restarts."""
    root = source_output_dir(spark, "performance_stream", raw_dir)
    upserted = performance_upsert.run(spark, raw_dir.rstrip("/") + "/perf_raw.parquet*", root)
    with performance_upsert.enough_tasks(spark, root):
        return store(upserted, "upserted-rows")


def stream_credit_alerts(spark, raw_dir) -> DataFrame:
    """Stream the raw performance table and keep alerts of first defaults and ended delinquency episodes."""
    root = source_output_dir(spark, "credit_alerts", raw_dir)
    return credit_alerts.run(spark, raw_dir.rstrip("/") + "/perf_raw.parquet*", root, _w(spark, raw_dir).default_months)


def build_warehouse(spark, raw_dir) -> DataFrame:
    w = _w(spark, raw_dir)
    return pipeline.build_warehouse(spark, w.orig_raw, w.perf_raw, source_output_dir(spark, "warehouse", raw_dir),
                                    w.default_months)
