"""The warehouse of one raw-table folder, built lazily and shared by all queries.

Every portfolio table, report and check starts from the panel, so the panel is built once
per session and state of the raw files, and stored as Parquet bucketed by ``loan_id``.
Derived tables that several queries read (loans, curves, rolls, transitions, episodes) are
stored too; the rest, typing included, are lazy DataFrames, so that a query scans only the
raw columns it needs.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import extracts, forecast, panel, portfolio, quality, staging
from loanbook.plans.session import default_months, store, store_by_loan
from loanbook.sources.tables import files_state, read_raw

_CACHE = {}


class Warehouse:
    def __init__(self, spark: SparkSession, raw_dir: str, default_months: int = 3, max_mob: int = 360,
                 horizon: int = 12, lookback: int = 12, min_obs: int = 50):
        self.spark = spark
        self.raw_dir = raw_dir
        self.default_months = default_months
        self.max_mob = max_mob
        self.horizon = horizon
        self.lookback = lookback
        self.min_obs = min_obs

    # Raw and typed tables.
    @property
    def orig_raw(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "orig_raw")

    @property
    def perf_raw(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "perf_raw")

    @property
    def tape_lines(self) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, "tape_lines")

    @property
    def originations(self) -> DataFrame:
        """Typed originations, repeated rows kept."""
        return staging.stage_originations(self.orig_raw)

    @property
    def performance(self) -> DataFrame:
        """Typed performance rows, repeated rows kept."""
        return staging.stage_performance(self.perf_raw)

    @property
    def origs(self) -> DataFrame:
        """Typed originations, exact repeats once."""
        return self.originations.dropDuplicates()

    # Panel and portfolio tables.
    @cached_property
    def panel(self) -> DataFrame:
        built = panel.panel_from_typed(self.performance, self.originations, self.default_months)
        return store_by_loan(built, rows=self.perf_raw.count())

    @cached_property
    def loans(self) -> DataFrame:
        return store(portfolio.loan_dimension(self.origs, self.panel), "loans")

    @property
    def windows(self) -> DataFrame:
        return portfolio.observation_windows(self.loans, self.panel)

    @cached_property
    def curves(self) -> DataFrame:
        return store(portfolio.vintage_curves(self.windows, self.max_mob), "curves")

    @property
    def pairs(self) -> DataFrame:
        return portfolio.month_pairs(self.panel)

    @cached_property
    def rolls(self) -> DataFrame:
        return store(portfolio.roll_rates(self.pairs), "rolls")

    @cached_property
    def transitions(self) -> DataFrame:
        return store(portfolio.state_transitions(self.pairs), "transitions")

    @property
    def runs(self) -> DataFrame:
        return portfolio.delinquency_runs(self.panel)

    @cached_property
    def episodes(self) -> DataFrame:
        return store(portfolio.delinquency_episodes(self.panel), "episodes")

    # Forecast.
    @cached_property
    def cutoffs(self) -> DataFrame:
        return store(forecast.backtest_cutoffs(self.panel, self.horizon, self.lookback), "cutoffs")

    @cached_property
    def trailing(self) -> DataFrame:
        return store(forecast.trailing_transitions(self.transitions, self.cutoffs, self.lookback,
                                                   self.default_months), "trailing")

    @property
    def matrices(self) -> DataFrame:
        return forecast.transition_matrix(self.trailing, self.cutoffs, self.default_months)

    @cached_property
    def start(self) -> DataFrame:
        return store(forecast.starting_population(self.panel, self.loans, self.cutoffs, self.horizon,
                                                  self.default_months), "start")

    @property
    def segments(self) -> DataFrame:
        return forecast.segment_matrices(self.trailing, self.matrices, self.start, self.min_obs,
                                         self.default_months)

    @property
    def projection(self) -> DataFrame:
        return forecast.project_states(self.start, self.matrices, self.segments, self.horizon,
                                       self.default_months)

    @property
    def forecast_v1(self) -> DataFrame:
        return forecast.forecast_pooled(self.projection, self.matrices)

    @property
    def forecast_v2(self) -> DataFrame:
        return forecast.forecast_by_vintage(self.projection, self.matrices)

    @cached_property
    def backtest(self) -> DataFrame:
        return store(forecast.markov_backtest(self.cutoffs, self.start, self.forecast_v1, self.forecast_v2), "backtest")

    # Checks.
    def tables(self) -> dict:
        """The eight warehouse tables by name, as the data checks see them."""
        return {"originations": self.originations, "performance": self.performance, "panel": self.panel,
                "loans": self.loans, "curves": self.curves, "rolls": self.rolls,
                "transitions": self.transitions, "episodes": self.episodes}

    def quality_report(self) -> DataFrame:
        t = self.tables()
        return quality.quality_report(
            quality.check_not_null(t), quality.check_unique(t), quality.check_accepted_values(t),
            quality.check_relationship(self.performance, self.originations),
            quality.check_early_default(self.panel), quality.check_status_codes(self.performance),
            quality.check_episode_outcomes(self.episodes, self.panel), quality.check_default_order(self.panel),
            quality.check_activity_after_exit(self.panel))

    # Extracts.
    def extracts(self) -> dict:
        return {"vintage_curves": extracts.extract_vintage_curves(self.curves),
                "roll_rates": extracts.extract_roll_rates(self.rolls),
                "episode_outcomes": extracts.extract_episode_outcomes(self.episodes),
                "forecast_backtest": extracts.extract_backtest(self.backtest)}


def warehouse(spark: SparkSession, raw_dir: str, **params) -> Warehouse:
    """The shared warehouse of ``raw_dir`` for this Spark application and parameters.

    It is built anew when a file in the folder was added, removed or changed.
    """
    params = {"default_months": default_months(spark)} | params
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), tuple(sorted(params.items())))
    state = files_state(spark, raw_dir)
    if key not in _CACHE or _CACHE[key][0] != state:
        _CACHE[key] = state, Warehouse(spark, raw_dir, **params)
    return _CACHE[key][1]
