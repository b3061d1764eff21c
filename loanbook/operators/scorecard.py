"""Default scorecard: each loan's probability of default within a year of a cut-off month.

Every cut-off gives one observation per live, non-defaulted loan, with what was known of it by
then. A logistic regression on the earlier cut-offs yields one weight per feature; scoring is a
weighted sum in plain column functions.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F

from loanbook.layouts import transient_states
from loanbook.operators.forecast import FORWARD

LEARN_UNTIL = "2015-12-01"
INTERCEPT = "intercept"


# Features from the loan's origination and its months up to the cut-off, in SQL. A missing score or
# ratio counts as the usual value beside a flag of its own, so no loan is dropped.
FEATURES = {
    "late_now": "least(months_late, 2) / 2",
    "late_share_of_year": "late_share",
    "ever_late": "least(worst_late, 2) / 2",
    "in_forbearance": "coalesce(is_in_forbearance, false)",
    "modified_before": "modified",
    "first_year": "coalesce(months_on_book <= 12, false)",
    "after_five_years": "coalesce(months_on_book > 60, false)",
    "credit_score": "coalesce((credit_score - 740) / 100, 0)",
    "no_credit_score": "credit_score is null",
    "loan_to_value": "coalesce((orig_ltv - 75) / 25, 0)",
    "debt_to_income": "coalesce((orig_dti - 35) / 10, 0)",
    "no_debt_to_income": "orig_dti is null",
    "interest_rate": "coalesce(orig_interest_rate - 5, 0)",
}


def scorecard_observations(panel: DataFrame, loans: DataFrame, cutoffs: DataFrame, horizon: int = 12,
                           default_months: int = 3) -> DataFrame:
    """Per cut-off and live, non-defaulted loan: the ``FEATURES`` and ``defaulted``, which tells whether
    the loan defaults outside forbearance in the ``horizon`` months after; NULL for the forward run.

    The history of a loan is read in its own windows, so the bucketed panel needs no shuffle for it.
    """
    number = F.year("reporting_month") * 12 + F.month("reporting_month")
    history = Window.partitionBy("loan_id").orderBy("month_number")
    so_far, last_year = history.rangeBetween(Window.unboundedPreceding, 0), history.rangeBetween(-11, 0)
    late = F.coalesce("months_delinquent", F.lit(0))
    rows = panel.withColumn("month_number", number).select(
        "loan_id", F.col("reporting_month").alias("cutoff_month"), "credit_state", "months_on_book", "is_in_forbearance",
        F.col("default_month_excl_forbearance").alias("later_default"), late.alias("months_late"),
        F.avg((late > 0).cast("double")).over(last_year).alias("late_share"), F.max(late).over(so_far).alias("worst_late"),
        F.coalesce(F.bool_or("is_modified").over(so_far), F.lit(False)).alias("modified"))
    month = F.col("cutoff_month")
    defaulted = F.coalesce((F.col("later_default") > month) & (F.col("later_default") <= F.add_months(month, horizon)),
                           F.lit(False))
    attributes = loans.where(~F.col("is_default_before_first_payment")).select(
        "loan_id", "credit_score", "orig_ltv", "orig_dti", "orig_interest_rate")
    return (rows.where(F.col("credit_state").isin(transient_states(default_months)))
            .join(F.broadcast(cutoffs), "cutoff_month").join(attributes, "loan_id")
            .select("loan_id", "cutoff_month", F.when(F.col("run_type") != FORWARD, defaulted).alias("defaulted"),
                    *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]))


def learn_scorecard(observations: DataFrame) -> DataFrame:
    """``feature`` and ``weight`` of a logistic regression on the observations with a known outcome.

    With one outcome only, its share is everybody's probability; without any observation that is 0.
    """
    known = observations.where("defaulted is not null").withColumn("label", F.col("defaulted").cast("double"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    weights = {INTERCEPT: math.inf if share else -math.inf}
    if 0 < share < 1:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(
            known.select("label", array_to_vector(F.array(*FEATURES)).alias("features")))
        weights = {INTERCEPT: model.intercept} | dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    return observations.sparkSession.createDataFrame(list(weights.items()), "feature string, weight double")


def score_loans(observations: DataFrame, scorecard: DataFrame) -> DataFrame:
    """``default_probability`` of every observation, beside ``defaulted``."""
    weights = {r.feature: r.weight for r in scorecard.collect()}  # one row per feature
    points = F.lit(weights.pop(INTERCEPT))
    for feature, weight in weights.items():
        points = points + weight * F.col(feature)
    return observations.select("loan_id", "cutoff_month", (1 / (1 + F.exp(-points))).alias("default_probability"),
                               "defaulted")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """One row: back-test ``loans``, ``defaults``, and ``ranked_right``, the share of pairs of a defaulted
    and another loan in which the defaulted one has the higher probability; ties count half.

    Log-odds are compared in steps of 0.01, so the window runs over a few thousand rows.
    """
    p = F.col("default_probability")
    odds = F.when((p > 0) & (p < 1), F.round(F.ln(p / (1 - p)), 2)).otherwise(F.when(p > 0, 1000.0).otherwise(-1000.0))
    steps = (scored.where("defaulted is not null").groupBy(odds.alias("odds"))
             .agg(F.count_if("defaulted").alias("bad"), F.count_if(~F.col("defaulted")).alias("good")))
    below = F.sum("good").over(Window.orderBy("odds")) - F.col("good") / 2
    return steps.withColumn("pairs", F.col("bad") * below).agg(
        F.coalesce(F.sum(F.col("bad") + F.col("good")), F.lit(0)).alias("loans"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("defaults"),
        F.try_divide(F.sum("pairs"), F.sum("bad") * F.sum("good")).alias("ranked_right"))
