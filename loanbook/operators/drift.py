"""Shifts in what is lent: how far the values of origination fields moved from one vintage to the next."""

from pyspark.sql import DataFrame, Window, functions as F

NUMBERS = ["credit_score", "orig_ltv", "orig_dti", "orig_upb", "orig_interest_rate", "orig_loan_term"]
CODES = ["loan_purpose", "channel", "occupancy_status", "property_type", "is_first_time_homebuyer"]
#: A distance above this matters; one below ``CHANCE`` times the sampling error can be chance (1 in 100).
MATERIAL = 0.1
CHANCE = 1.63


def underwriting_drift(origs: DataFrame) -> DataFrame:
    """Per vintage and field: the distance to the closest earlier vintage, and whether it is a shift.

    The distance of numbers is the greatest difference between the shares of loans up to any value, that
    of codes half the sum of the differences between the shares of each value. A missing value is a value
    of its own, below all numbers. ``origs`` are typed originations, each loan once; loans without a
    vintage are left out.

    All fields are counted by value in one pass; what follows works on these counts.
    """
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("number"), F.lit(None).cast("string").alias("code"))
                       for f in NUMBERS],
                     *[F.struct(F.lit(f).alias("field"), F.lit(None).cast("double").alias("number"), F.col(f).cast("string").alias("code"))
                       for f in CODES])
    counts = (origs.where("vintage_year is not null").select("vintage_year", F.inline(fields))
              .groupBy("vintage_year", "field", "number", "code").agg(F.count("*").alias("n")))

    # every count serves its own vintage and, as the earlier one, the vintage after it
    years = counts.select("vintage_year").distinct()
    following = years.select("vintage_year", F.lead("vintage_year").over(Window.orderBy("vintage_year")).alias("next_year"))
    roles = F.array(F.struct(F.col("vintage_year").alias("year"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.col("next_year").alias("year"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")))
    both = (counts.join(F.broadcast(following), "vintage_year").select("field", "number", "code", F.inline(roles))
            .where("year is not null")
            .groupBy("year", "field", "number", "code").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    whole = Window.partitionBy("year", "field")
    up_to = whole.orderBy(F.asc_nulls_first("number")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shares = both.select(
        "*", F.sum("now").over(whole).alias("loans"), F.sum("before").over(whole).alias("previous_loans"),
        F.sum("now").over(up_to).alias("now_up_to"), F.sum("before").over(up_to).alias("before_up_to"))

    def gap(now, before):
        return F.abs(F.col(now) / F.col("loans") - F.col(before) / F.col("previous_loans"))

    missing = F.coalesce(F.sum(F.when(F.col("number").isNull() & F.col("code").isNull(), F.col("now"))), F.lit(0))
    distance = F.when(F.col("field").isin(NUMBERS), F.max(gap("now_up_to", "before_up_to"))).otherwise(F.sum(gap("now", "before")) / 2)
    chance = CHANCE * F.sqrt(1 / F.col("loans") + 1 / F.col("previous_loans"))
    return (shares.where("previous_loans > 0").groupBy("year", "field", "loans", "previous_loans")
            .agg((100 * missing / F.col("loans")).alias("missing_pct"), distance.alias("distance"))
            .select(F.col("year").alias("vintage_year"), "field", "loans", "previous_loans", "missing_pct", "distance",
                    ((F.col("distance") > MATERIAL) & (F.col("distance") > chance)).alias("shifted")))
