"""Credit-risk studies on the loan panel: balance movements, competing risks, stress tests and
the sensitivity of defaults to their definition."""

from pyspark.sql import DataFrame, Window, functions as F

from loanbook.functions import month_mob
from loanbook.layouts import DELINQUENT_BUCKETS, LOSS_EXIT_CODES, PREPAID_CODE, forecast_states, transient_states
from loanbook.operators.forecast import FORWARD, pack_matrix, project

UPB = "decimal(24,2)"


def portfolio_rollforward(panel: DataFrame) -> DataFrame:
    """Per calendar month: live and delinquent loans, and the balance from opening to closing.

    A loan is live in a month if it reports there without a zero balance code. Every live row is
    compared with the loan's rows one month before and after it, so the panel is read once, and
    only sums per month are shuffled. Months without any row are listed too.
    """
    month, code = F.col("reporting_month"), F.col("zero_balance_code")
    timeline = Window.partitionBy("loan_id").orderBy("reporting_month")
    here = F.struct(month.alias("month"), code.alias("code"), F.coalesce("current_upb", F.lit(0)).alias("upb"))
    rows = (panel.where(month.isNotNull())
            .select("reporting_month", "delinquency_bucket", here.alias("now"), F.lag(here).over(timeline).alias("before"),
                    F.lead(here).over(timeline).alias("after")))
    upb, next_code = F.col("now.upb"), F.col("after.code")
    stayed = F.coalesce((F.col("before.month") == F.add_months(month, -1)) & F.col("before.code").isNull(), F.lit(False))
    reports_next = F.coalesce(F.col("after.month") == F.add_months(month, 1), F.lit(False))

    def total(amount, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(UPB)

    live = rows.where("now.code is null").groupBy("reporting_month").agg(
        F.count("*").alias("live_loans"),
        F.count_if(F.col("delinquency_bucket").isin([*DELINQUENT_BUCKETS, "REO"])).alias("delinquent_loans"),
        total(upb, ~stayed).alias("joined_upb"), total(F.col("before.upb") - upb, stayed).alias("paydown_upb"),
        total(upb).alias("closing_upb"),
        total(upb, reports_next & (next_code == PREPAID_CODE)).alias("prepaid_upb"),
        total(upb, reports_next & next_code.isin(LOSS_EXIT_CODES)).alias("loss_upb"),
        total(upb, reports_next & ~next_code.isin(PREPAID_CODE, *LOSS_EXIT_CODES)).alias("removed_upb"),
        total(upb, ~reports_next).alias("missing_upb"))
    left = ["prepaid_upb", "loss_upb", "removed_upb", "missing_upb"]  # in the month after
    after = live.select(F.add_months("reporting_month", 1).alias("reporting_month"),
                        F.col("closing_upb").alias("opening_upb"), *left)
    months = (panel.agg(F.min("reporting_month").alias("first"), F.max("reporting_month").alias("last"))
              .where("first is not null")
              .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("reporting_month")))
    counts, sums = ["live_loans", "delinquent_loans"], ["opening_upb", "joined_upb", "paydown_upb", *left, "closing_upb"]
    return (months.join(live.drop(*left), "reporting_month", "left").join(after, "reporting_month", "left")
            .select("reporting_month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    *[F.coalesce(c, F.lit(0)).cast(UPB).alias(c) for c in sums]))


def competing_risks(loans: DataFrame) -> DataFrame:
    """Per vintage and month on book: default hazard, survival, and cumulative incidence of default
    and of prepayment, each in presence of the other; loans that leave otherwise are censored.
    """
    exit_month, default_month = F.col("exit_month"), F.col("default_month")
    defaulted = default_month.isNotNull() & F.coalesce(exit_month >= default_month, F.lit(True))
    prepaid = ~defaulted & F.coalesce((F.col("zero_balance_code") == PREPAID_CODE) & exit_month.isNotNull(), F.lit(False))
    end = F.when(defaulted, default_month).otherwise(F.coalesce(exit_month, "last_reported_month"))
    ends = (loans.where(~F.col("is_default_before_first_payment"))
            .select("vintage_year", month_mob("first_payment_month", end).alias("months_on_book"),
                    defaulted.alias("defaulted"), prepaid.alias("prepaid"))
            .where("months_on_book >= 1")
            .groupBy("vintage_year", "months_on_book").agg(
                F.count("*").alias("ended"), F.count_if("defaulted").alias("defaults"),
                F.count_if("prepaid").alias("prepayments")))
    months = (ends.groupBy("vintage_year").agg(F.max("months_on_book").alias("last"))
              .select("vintage_year", F.explode(F.expr("sequence(1L, last)")).alias("months_on_book")))
    vintage = Window.partitionBy("vintage_year").orderBy("months_on_book")
    until = vintage.rowsBetween(Window.unboundedPreceding, 0)
    onward = vintage.rowsBetween(0, Window.unboundedFollowing)
    leaving = (F.col("defaults") + F.col("prepayments")) / F.col("at_risk")

    def incidence(events):
        return F.sum(F.col("alive_before") * F.col(events) / F.col("at_risk")).over(until)

    return (months.join(ends, ["vintage_year", "months_on_book"], "left").na.fill(0, ["ended", "defaults", "prepayments"])
            .withColumn("at_risk", F.sum("ended").over(onward))
            .withColumn("survival", F.product(1 - leaving).over(until))
            .withColumn("alive_before", F.lag("survival", 1, 1.0).over(vintage))
            .select("vintage_year", "months_on_book", "at_risk", "defaults", "prepayments",
                    (F.col("ended") - F.col("defaults") - F.col("prepayments")).alias("censored"),
                    (F.col("defaults") / F.col("at_risk")).alias("default_hazard"), "survival",
                    incidence("defaults").alias("default_incidence"),
                    incidence("prepayments").alias("prepayment_incidence")))


def default_definition_study(panel: DataFrame, thresholds=(2, 3, 4, 6)) -> DataFrame:
    """Per default threshold (months late) and vintage: loans, defaults with and without
    forbearance, and how many raw defaults were current again later or ended in a loss.

    All thresholds come from one aggregate per loan.
    """
    month = F.col("reporting_month")
    exits = F.col("is_loss_exit") | F.coalesce("is_reo_acquisition", F.lit(False))

    def first_default(threshold, counts=F.lit(True)):
        late = F.coalesce(F.col("months_delinquent") >= threshold, F.lit(False))
        return F.min(F.when(exits | (late & counts), month))

    loans = panel.groupBy("vintage_year", "loan_id").agg(
        F.array(*[F.struct(F.lit(n).alias("default_months"), first_default(n).alias("month"),
                           first_default(n, ~F.col("is_in_forbearance")).alias("month_excl_forbearance"))
                  for n in thresholds]).alias("definitions"),
        F.max(F.when(F.col("delinquency_bucket") == "Current", month)).alias("last_current"),
        F.bool_or("is_loss_exit").alias("has_loss_exit"))
    counts = (loans.select("*", F.inline("definitions")).groupBy("default_months", "vintage_year").agg(
        F.count("*").alias("loans"), F.count("month").alias("defaults"),
        F.count("month_excl_forbearance").alias("defaults_excl_forbearance"),
        F.count_if(F.col("last_current") > F.col("month")).alias("resumed"),
        F.count_if(F.col("month").isNotNull() & F.col("has_loss_exit")).alias("loss_exits")))

    def percent(c):
        return F.when(F.col("defaults") > 0, 100.0 * F.col(c) / F.col("defaults"))

    return counts.select("*", percent("resumed").alias("resumed_pct"), percent("loss_exits").alias("loss_pct"))


def loss_severity_rate(performance: DataFrame) -> DataFrame:
    """One row: the share of the removed balance that loss exits lost, repeated rows counted once."""
    amounts = performance.where(F.col("zero_balance_code").isin(LOSS_EXIT_CODES) & F.col("actual_loss").isNotNull()
                                & F.col("zero_balance_removal_upb").isNotNull()).dropDuplicates()
    removed = F.sum("zero_balance_removal_upb").cast("double")
    return amounts.agg(F.when(removed != 0, -F.sum("actual_loss").cast("double") / removed).alias("severity"))


def stress_test_losses(panel: DataFrame, loans: DataFrame, performance: DataFrame, cutoffs: DataFrame,
                       matrices: DataFrame, horizon: int = 12, default_months: int = 3) -> DataFrame:
    """Expected defaults and loss of today's loans if the roll rates of each past cut-off returned.

    Today's loans are summed by vintage and credit state first; those few rows then meet the
    scenarios, one per calendar year.
    """
    states = forecast_states(default_months)
    today = cutoffs.where(F.col("run_type") == FORWARD).select(F.col("cutoff_month").alias("reporting_month"))
    live = (panel.where(F.col("credit_state").isin(transient_states(default_months)))
            .join(F.broadcast(today), "reporting_month")
            .join(loans.where(~F.col("is_default_before_first_payment")), "loan_id", "left_semi"))

    def by_state(amount):
        return F.array(*[F.coalesce(F.sum(F.when(F.col("credit_state") == s, amount)), F.lit(0)).cast("double")
                         for s in states])

    exposure = live.groupBy("vintage_year").agg(
        F.count("*").alias("loans"), F.coalesce(F.sum("current_upb"), F.lit(0)).cast(UPB).alias("exposure_upb"),
        by_state(F.lit(1)).alias("loans_by_state"), by_state(F.col("current_upb")).alias("upb_by_state"))
    scenarios = (pack_matrix(matrices.where("version = 'v1'"), ["cutoff_month"], states)
                 .join(F.broadcast(cutoffs), "cutoff_month"))

    def defaulted(vector):
        return project(F.col(vector), F.col("matrix"), len(states), horizon)[states.index("Defaulted")]

    return (exposure.crossJoin(F.broadcast(scenarios)).crossJoin(F.broadcast(loss_severity_rate(performance)))
            .select(F.col("cutoff_month").alias("scenario_month"), "run_type", "vintage_year", "loans", "exposure_upb",
                    defaulted("loans_by_state").alias("expected_defaults"),
                    defaulted("upb_by_state").alias("expected_default_upb"), "severity")
            .withColumn("expected_loss", F.col("expected_default_upb") * F.col("severity")).drop("severity"))
