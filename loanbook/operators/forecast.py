"""Markov default forecast and its back-test.

All cut-offs are handled in one plan, with ``cutoff_month`` as a grouping key, instead of
querying the panel once per cut-off. The cut-off table holds one row per calendar year of
data plus one, so it is broadcast; everything else it meets is either the panel rows of
the cut-off months or already-aggregated transition counts. Matrices are packed into
``array<array<double>>`` by explicit state index and projected with Spark's higher-order
functions, so no row crosses into Python.
"""

from pyspark.sql import DataFrame, Window, functions as F

from loanbook.functions import round_half_away
from loanbook.layouts import ABSORBING_STATES, DELINQUENT_BUCKETS, PREPAID_CODE, forecast_states, transient_states
from loanbook.operators.portfolio import eligible

SHOCK_CUTOFFS = ["2007-12-01", "2008-12-01", "2019-12-01"]
BACK_TEST = "back-test"
FORWARD = "forward forecast"


def backtest_cutoffs(panel: DataFrame, horizon: int = 12, lookback: int = 12,
                     anchor_month: int = 12) -> DataFrame:
    """Each anchor month (December) with ``lookback`` months of data before it and
    ``horizon`` after it, plus the panel's last month as a forward run."""
    bounds = panel.agg(F.min("reporting_month").alias("first"), F.max("reporting_month").alias("last"))
    years = bounds.select("first", "last",
                          F.explode(F.sequence(F.year("first"), F.year("last"))).alias("year"))
    back = (years.select("first", "last", F.make_date("year", F.lit(anchor_month), F.lit(1)).alias("t"))
            .where((F.add_months("t", -lookback) >= F.col("first")) & (F.add_months("t", horizon) <= F.col("last")))
            .select(F.col("t").alias("cutoff_month"), F.lit(BACK_TEST).alias("run_type")))
    forward = (bounds.where(F.col("last").isNotNull())
               .select(F.col("last").alias("cutoff_month"), F.lit(FORWARD).alias("run_type")))
    return back.unionByName(forward)


def trailing_transitions(transitions: DataFrame, cutoffs: DataFrame, lookback: int = 12,
                         default_months: int = 3) -> DataFrame:
    """Transition counts in the ``lookback`` months before each cut-off.

    A count of month m belongs to every cut-off T with T - lookback <= m < T, i.e. T in
    (m, m + lookback]. Each (already aggregated) count row is expanded to those months and
    equi-joined to the broadcast cut-off table.
    """
    keys = ["cutoff_month", "vintage_year", "is_in_forbearance", "from_state", "to_state"]
    expanded = (transitions
                .where(F.col("from_state").isin(transient_states(default_months))
                       & (F.col("to_state") != "Unknown"))
                .withColumn("cutoff_month", F.explode(F.transform(
                    F.sequence(F.lit(1), F.lit(lookback)), lambda k: F.add_months("from_month", k)))))
    return (expanded.join(F.broadcast(cutoffs.select("cutoff_month")), "cutoff_month")
            .groupBy(*keys).agg(F.sum("loans").alias("loans"))
            .where(F.col("loans") > 0))


def _state_grid(df: DataFrame, states) -> DataFrame:
    """``df`` times every (from_state, to_state) pair of ``states``."""
    arr = F.array(*[F.lit(s) for s in states])
    return (df.withColumn("from_state", F.explode(arr))
            .withColumn("to_state", F.explode(arr)))


def _identity(from_c, to_c):
    return F.when(from_c == to_c, F.lit(1.0)).otherwise(F.lit(0.0))


def transition_matrix(trailing: DataFrame, cutoffs: DataFrame, default_months: int = 3) -> DataFrame:
    """Pooled monthly transition matrices per cut-off: ``v1`` all counts, ``v2`` outside
    forbearance. Absorbing and empty rows are identity rows; every row sums to one."""
    states = forecast_states(default_months)
    counts = (trailing.withColumn("version", F.explode(
                  F.when(F.col("is_in_forbearance"), F.array(F.lit("v1")))
                  .otherwise(F.array(F.lit("v1"), F.lit("v2")))))
              .groupBy("cutoff_month", "version", "from_state", "to_state")
              .agg(F.sum("loans").alias("n")))
    grid = _state_grid(cutoffs.select("cutoff_month", F.explode(F.array(F.lit("v1"), F.lit("v2"))).alias("version")),
                       states)
    keys = ["cutoff_month", "version", "from_state", "to_state"]
    row = Window.partitionBy("cutoff_month", "version", "from_state")
    return (grid.join(counts, keys, "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
            .withColumn("total", F.sum("n").over(row))
            .select(*keys, _row_probability(F.col("n"), F.col("total")).alias("probability")))


def _row_probability(n, total, use_counts=None):
    frm, to = F.col("from_state"), F.col("to_state")
    counts_ok = total > 0 if use_counts is None else use_counts
    return (F.when(frm.isin(ABSORBING_STATES), _identity(frm, to))
            .when(counts_ok, n.cast("double") / total.cast("double"))
            .otherwise(_identity(frm, to)))


def starting_population(panel: DataFrame, loans: DataFrame, cutoffs: DataFrame, horizon: int = 12,
                        default_months: int = 3) -> DataFrame:
    """Live, non-defaulted loans at each cut-off by vintage and state, with their actual
    defaults and prepayments in the ``horizon`` months after it."""
    t = F.col("cutoff_month")

    def in_window(c):
        return (F.col(c) > t) & (F.col(c) <= F.add_months(t, horizon))

    at_cutoff = (panel.where(F.col("credit_state").isin(transient_states(default_months)))
                 .join(F.broadcast(cutoffs.select("cutoff_month")),
                       F.col("reporting_month") == F.col("cutoff_month"))
                 .select("loan_id", "vintage_year", "credit_state", "cutoff_month"))
    outcomes = (loans.where(~F.col("is_default_before_first_payment"))
                .select("loan_id", "default_month", "zero_balance_code", "exit_month"))
    return (at_cutoff.join(outcomes, "loan_id")
            .groupBy("cutoff_month", "vintage_year", "credit_state")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_if(in_window("default_month")).alias("actual_defaults"),
                 F.count_if((F.col("zero_balance_code") == PREPAID_CODE) & in_window("exit_month"))
                 .alias("actual_prepays")))


def segment_matrices(trailing: DataFrame, pooled: DataFrame, start: DataFrame, min_obs: int = 50,
                     default_months: int = 3) -> DataFrame:
    """One matrix per cut-off and starting vintage from its own non-forbearance counts;
    a row with fewer than ``min_obs`` transitions takes the cut-off's pooled ``v2`` row."""
    states = forecast_states(default_months)
    seg = ["cutoff_month", "vintage_year"]
    own = (trailing.where(~F.col("is_in_forbearance"))
           .groupBy(*seg, "from_state", "to_state").agg(F.sum("loans").alias("n")))
    grid = _state_grid(start.select(*seg).distinct(), states)
    v2 = (pooled.where(F.col("version") == "v2")
          .select("cutoff_month", "from_state", "to_state", F.col("probability").alias("pooled")))
    row = Window.partitionBy(*seg, "from_state")
    frm = F.col("from_state")
    own_row = (~frm.isin(ABSORBING_STATES)) & (F.col("total") >= min_obs)
    return (grid.join(own, seg + ["from_state", "to_state"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
            .withColumn("total", F.sum("n").over(row))
            .join(v2, ["cutoff_month", "from_state", "to_state"], "left")
            .select(*seg, "from_state", "to_state",
                    F.when(frm.isin(ABSORBING_STATES), _identity(frm, F.col("to_state")))
                    .when(own_row, F.col("n").cast("double") / F.col("total").cast("double"))
                    .otherwise(F.col("pooled")).alias("probability"),
                    own_row.alias("own_row")))


def pack_matrix(matrices: DataFrame, keys, states) -> DataFrame:
    """Rows of (keys, from_state, to_state, probability) as one array<array<double>> per key."""
    cells = [F.array(*[F.max(F.when((F.col("from_state") == i) & (F.col("to_state") == j), F.col("probability")))
                       for j in states]) for i in states]
    return matrices.groupBy(*keys).agg(F.array(*cells).alias("matrix"))


def _pack_vector(start: DataFrame, keys, states) -> DataFrame:
    return start.groupBy(*keys).agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("credit_state") == s, F.col("loans"))), F.lit(0)).cast("double")
        for s in states]).alias("vector"))


def project(vector, matrix, n: int, horizon: int):
    """``vector`` times ``matrix`` to the power ``horizon``, as ``horizon`` one-month steps."""
    idx = F.sequence(F.lit(0), F.lit(n - 1))

    def step(acc, _):
        return F.transform(idx, lambda j: F.aggregate(
            idx, F.lit(0.0), lambda s, i: s + acc[i] * matrix[i][j]))

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), vector, step)


def project_states(start: DataFrame, pooled: DataFrame, segments: DataFrame, horizon: int = 12,
                   default_months: int = 3) -> DataFrame:
    """Expected loans per state ``horizon`` months after each cut-off: ``v1`` projects all
    starting loans through the pooled matrix, ``v2`` each vintage through its own."""
    states = forecast_states(default_months)
    n = len(states)
    names = F.array(*[F.lit(s) for s in states])
    v1 = (_pack_vector(start, ["cutoff_month"], states)
          .join(pack_matrix(pooled.where(F.col("version") == "v1"), ["cutoff_month"], states), "cutoff_month")
          .select("cutoff_month", F.lit("v1").alias("version"), F.lit(None).cast("int").alias("vintage_year"),
                  "vector", "matrix"))
    v2 = (_pack_vector(start, ["cutoff_month", "vintage_year"], states)
          .join(pack_matrix(segments, ["cutoff_month", "vintage_year"], states), ["cutoff_month", "vintage_year"])
          .select("cutoff_month", F.lit("v2").alias("version"), "vintage_year", "vector", "matrix"))
    return (v1.unionByName(v2)
            .select("cutoff_month", "version", "vintage_year",
                    F.posexplode(project(F.col("vector"), F.col("matrix"), n, horizon)).alias("pos", "expected_loans"))
            .select("cutoff_month", "version", "vintage_year",
                    F.element_at(names, F.col("pos") + 1).alias("state"), "expected_loans"))


def _roll_60(pooled: DataFrame, version: str) -> DataFrame:
    return (pooled.where((F.col("version") == version) & (F.col("from_state") == "60")
                         & (F.col("to_state") == "Defaulted"))
            .select("cutoff_month", F.col("probability").alias(f"monthly_roll_60_to_default_{version}")))


def forecast_pooled(projection: DataFrame, pooled: DataFrame) -> DataFrame:
    """Version 1: projected defaults and prepayments from the pooled matrix, unrounded."""
    v1 = projection.where(F.col("version") == "v1")
    return (v1.groupBy("cutoff_month").agg(
                F.sum(F.when(F.col("state") == "Defaulted", F.col("expected_loans"))).alias("forecast_defaults_v1"),
                F.sum(F.when(F.col("state") == "Prepaid", F.col("expected_loans"))).alias("forecast_prepays_v1"))
            .join(_roll_60(pooled, "v1"), "cutoff_month", "left")
            .select("cutoff_month", "forecast_defaults_v1", "forecast_prepays_v1", "monthly_roll_60_to_default_v1"))


def forecast_by_vintage(projection: DataFrame, pooled: DataFrame) -> DataFrame:
    """Version 2: projected defaults summed over vintages, each with its own matrix."""
    v2 = projection.where(F.col("version") == "v2")
    return (v2.groupBy("cutoff_month").agg(
                F.sum(F.when(F.col("state") == "Defaulted", F.col("expected_loans"))).alias("forecast_defaults_v2"))
            .join(_roll_60(pooled, "v2"), "cutoff_month", "left")
            .select("cutoff_month", "forecast_defaults_v2", "monthly_roll_60_to_default_v2"))


BACKTEST_COLUMNS = [
    "cutoff_month", "run_type", "loans_at_cutoff", "actual_defaults", "forecast_defaults_v1", "error_pct_v1",
    "forecast_defaults_v2", "error_pct_v2", "monthly_roll_60_to_default_v1", "monthly_roll_60_to_default_v2",
    "forecast_prepays_v1", "actual_prepays",
]


def markov_backtest(cutoffs: DataFrame, start: DataFrame, v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Forecast against actual twelve-month defaults, one row per cut-off with starting loans."""
    back = F.col("run_type") == BACK_TEST
    totals = start.groupBy("cutoff_month").agg(F.sum("loans").alias("loans_at_cutoff"),
                                               F.sum("actual_defaults").alias("actual_defaults"),
                                               F.sum("actual_prepays").alias("actual_prepays"))

    def error(forecast):
        a = F.col("actual_defaults").cast("double")
        return F.when(a != 0, round_half_away(F.lit(100.0) * (F.col(forecast) - a) / a, 1))

    return (F.broadcast(cutoffs).join(totals, "cutoff_month")
            .join(v1, "cutoff_month", "left").join(v2, "cutoff_month", "left")
            .withColumns({"actual_defaults": F.when(back, F.col("actual_defaults")),
                          "actual_prepays": F.when(back, F.col("actual_prepays"))})
            .withColumns({"error_pct_v1": error("forecast_defaults_v1"),
                          "error_pct_v2": error("forecast_defaults_v2")})
            .withColumns({"forecast_defaults_v1": round_half_away("forecast_defaults_v1", 1),
                          "forecast_defaults_v2": round_half_away("forecast_defaults_v2", 1),
                          "forecast_prepays_v1": round_half_away("forecast_prepays_v1", 1),
                          "monthly_roll_60_to_default_v1": round_half_away("monthly_roll_60_to_default_v1", 4),
                          "monthly_roll_60_to_default_v2": round_half_away("monthly_roll_60_to_default_v2", 4)})
            .select(*BACKTEST_COLUMNS))


def backtest_excl_forbearance(panel: DataFrame, loans: DataFrame, cutoffs: DataFrame, trailing: DataFrame,
                              pooled: DataFrame, horizon: int = 12, min_obs: int = 50,
                              default_months: int = 3) -> DataFrame:
    """Back-test of a forecast that leaves forbearance out of its estimate and of its target.

    A loan that is late in forbearance has not defaulted by this definition, so it may stand in a state
    that no matrix covers. Such loans are counted in columns of their own and not forecast.
    """
    states, t, month = forecast_states(default_months), F.col("cutoff_month"), F.col("default_month_excl_forbearance")
    defaults = F.count_if((month > t) & (month <= F.add_months(t, horizon)))
    covered = F.col("credit_state").isin(transient_states(default_months))
    start = (eligible(panel).withColumn("credit_state", F.col("credit_state_excl_forbearance"))
             .where(covered | F.col("credit_state").isin(DELINQUENT_BUCKETS))
             .join(F.broadcast(cutoffs), F.col("reporting_month") == t)
             .join(loans.select("loan_id").distinct(), "loan_id", "left_semi")
             .groupBy("cutoff_month", "run_type", "vintage_year", "credit_state")
             .agg(F.count("*").alias("loans"), defaults.alias("defaults")))
    keys = ["cutoff_month", "vintage_year"]
    matrices = pack_matrix(segment_matrices(trailing, pooled, start.where(covered), min_obs, default_months), keys, states)
    projected = project(F.col("vector"), F.col("matrix"), len(states), horizon)[states.index("Defaulted")]
    expected = (_pack_vector(start.where(covered), keys, states).join(matrices, keys)
                .groupBy("cutoff_month").agg(F.sum(projected).alias("forecast")))

    def total(column, rows):
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))

    known, actual = F.col("run_type") == BACK_TEST, F.col("actual_defaults")
    return (start.groupBy("cutoff_month", "run_type").agg(
                total("loans", covered).alias("loans_at_cutoff"), total("defaults", covered).alias("actual_defaults"),
                total("loans", ~covered).alias("late_in_forbearance"),
                total("defaults", ~covered).alias("late_in_forbearance_defaults"))
            .join(expected, "cutoff_month")
            .select("cutoff_month", "run_type", "loans_at_cutoff", round_half_away("forecast", 1).alias("forecast_defaults"),
                    F.when(known, actual).alias("actual_defaults"),
                    F.when(known & (actual != 0), round_half_away(100.0 * (F.col("forecast") - actual) / actual, 1))
                    .alias("error_pct"),
                    "late_in_forbearance", F.when(known, F.col("late_in_forbearance_defaults")).alias("late_in_forbearance_defaults")))


def backtest_accuracy(backtest: DataFrame, shock_cutoffs=tuple(SHOCK_CUTOFFS)) -> DataFrame:
    """Median absolute error of each version over all back-tests and without the shock years."""
    shocks = [F.lit(s).cast("date") for s in shock_cutoffs]
    scope = F.when(F.col("cutoff_month").isin(*shocks), F.array(F.lit("all back-tests"))) \
        .otherwise(F.array(F.lit("all back-tests"), F.lit("excluding shock years")))
    tests = backtest.where(F.col("run_type") == BACK_TEST).withColumn("scope", F.explode(scope))
    stats = tests.groupBy("scope").agg(F.count(F.lit(1)).alias("back_tests"),
                                       F.median(F.abs("error_pct_v1")).alias("median_abs_error_v1"),
                                       F.median(F.abs("error_pct_v2")).alias("median_abs_error_v2"))
    scopes = backtest.sparkSession.range(1).select(
        F.explode(F.array(F.lit("all back-tests"), F.lit("excluding shock years"))).alias("scope"))
    return (scopes.join(F.broadcast(stats), "scope", "left")
            .select("scope", F.coalesce(F.col("back_tests"), F.lit(0)).cast("bigint").alias("back_tests"),
                    F.col("median_abs_error_v1").cast("double").alias("median_abs_error_v1"),
                    F.col("median_abs_error_v2").cast("double").alias("median_abs_error_v2")))
