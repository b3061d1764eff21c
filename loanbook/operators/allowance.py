"""Loss allowance of today's loans: expected credit loss over twelve months and over their life."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from loanbook.layouts import UNKNOWN_BAND, forecast_states, transient_states
from loanbook.operators.forecast import FORWARD, pack_matrix, segment_matrices
from loanbook.operators.portfolio import eligible

UPB = "decimal(24,2)"


def lifetime_losses(panel: DataFrame, performance: DataFrame, cutoffs: DataFrame, trailing: DataFrame,
                    pooled: DataFrame, severity: DataFrame, min_obs: int = 50, default_months: int = 3) -> DataFrame:
    """Per vintage and delinquency bucket: live loans, their balance and their expected losses.

    A loan below the default threshold moves by the monthly roll rates of its vintage and, if it defaults,
    loses the share ``severity`` (one row) of what it then owes; it pays level instalments until then. One
    beyond the threshold loses that share of today's balance. A loan without a known remaining term is
    given twelve months. Losses are NULL for an unknown bucket or severity.

    Losses are in proportion to the balance, so balances are first summed by bucket, rate and term.
    """
    states, origins = forecast_states(default_months), transient_states(default_months)
    today = F.broadcast(cutoffs.where(F.col("run_type") == FORWARD).select(F.col("cutoff_month").alias("reporting_month")))
    terms = (performance.join(today, "reporting_month").groupBy("loan_id")
             .agg(F.max("remaining_months_to_maturity").alias("term")))
    live = (eligible(panel).where("zero_balance_code is null").join(today, "reporting_month").join(terms, "loan_id", "left")
            .groupBy("vintage_year", "delinquency_bucket", F.when(F.col("term") >= 1, F.col("term")).otherwise(12).alias("term"),
                     (F.coalesce(F.col("current_interest_rate").cast("double"), F.lit(0.0)) / 1200).alias("rate"))
            .agg(F.count("*").alias("loans"), F.coalesce(F.sum("current_upb"), F.lit(0)).cast(UPB).alias("upb")))

    vintages = live.groupBy("vintage_year").agg(F.max("term").alias("months")).crossJoin(
        today.withColumnRenamed("reporting_month", "cutoff_month"))
    matrices = segment_matrices(trailing, pooled, vintages, min_obs, default_months)
    timing = (pack_matrix(matrices, ["vintage_year"], states).join(vintages, "vintage_year")
              .select("vintage_year", F.posexplode(_default_timing(len(origins))("matrix", "months")).alias("place", "defaults"))
              .select("vintage_year", F.array(*[F.lit(s) for s in origins])[F.col("place")].alias("delinquency_bucket"), "defaults"))

    def loss(months):
        """Sum over months of the chance to default then times the share of the balance still owed."""
        growth, term = 1 + F.col("rate"), F.col("term")
        paid_off = F.pow(growth, term)

        def step(total, k):
            owed = F.when(F.col("rate") == 0, (term - k + 1) / term).otherwise((paid_off - F.pow(growth, k - 1)) / (paid_off - 1))
            return total + F.element_at("defaults", k) * owed

        return F.aggregate(F.sequence(F.lit(1), months), F.lit(0.0), step)

    bucket, upb = F.col("delinquency_bucket"), F.col("upb").cast("double")

    def expected(months):
        share = F.when(bucket.isin(origins), loss(months)).when(bucket != UNKNOWN_BAND, 1.0)
        return F.sum(upb * share * F.col("severity"))

    return (live.join(F.broadcast(timing), ["vintage_year", "delinquency_bucket"], "left").crossJoin(F.broadcast(severity))
            .groupBy("vintage_year", "delinquency_bucket")
            .agg(F.sum("loans").alias("loans"), F.sum("upb").cast(UPB).alias("exposure_upb"),
                 expected(F.least(F.col("term"), F.lit(12))).alias("expected_loss_12_months"),
                 expected(F.col("term")).alias("expected_loss_lifetime")))


def _default_timing(origins):
    """Probability of default in month 1, 2, ... for each of the first ``origins`` states of a matrix."""
    @F.pandas_udf(ArrayType(ArrayType(DoubleType())))
    def timing(matrices: pd.Series, months: pd.Series) -> pd.Series:
        return pd.Series([default_timing(np.stack(m), n, origins).tolist() for m, n in zip(matrices, months)])
    return timing


def default_timing(matrix: np.ndarray, months: int, origins: int) -> np.ndarray:
    """Row per starting state, column per month: the probability that the loan defaults in that month."""
    defaulted = np.zeros((months + 1, len(matrix)))
    defaulted[0, origins] = 1.0  # the first absorbing state
    for k in range(months):
        defaulted[k + 1] = matrix @ defaulted[k]
    return np.diff(defaulted[:, :origins], axis=0).T
