"""Data-quality checks.

Each check returns the violating rows (or counts), so it runs on real data in every
build as well as in tests. Counting checks are single aggregations; per-table checks are
evaluated in one pass per table and unpivoted, never one scan per column.
"""

from pyspark.sql import DataFrame, Window, functions as F

from loanbook.layouts import BUCKETS, CREDIT_SCORE_BANDS, EPISODE_OUTCOMES, KNOWN_EXIT_CODES, LOAN_STATUSES

# Columns each warehouse table declares required (never NULL).
REQUIRED_COLUMNS = {
    "originations": ["loan_id", "vintage_year", "first_payment_month", "orig_upb"],
    "performance": ["loan_id", "reporting_month", "delinquency_status_code"],
    "panel": ["delinquency_bucket", "credit_state", "months_on_book"],
    "loans": ["loan_id", "loan_status"],
    "curves": ["cumulative_default_rate", "loans_observable"],
    "rolls": ["from_bucket", "to_bucket"],
    "episodes": ["episode_id"],
    "transitions": ["from_state", "to_state"],
}

# Keys each warehouse table declares unique.
UNIQUE_KEYS = {
    "originations": ["loan_id"],
    "performance": ["loan_id", "reporting_month"],
    "panel": ["loan_id", "reporting_month"],
    "loans": ["loan_id"],
    "curves": ["vintage_year", "credit_score_band", "months_on_book"],
    "episodes": ["episode_id"],
}

# Declared value domains: (table, column) -> accepted values.
ACCEPTED_VALUES = {
    ("performance", "zero_balance_code"): KNOWN_EXIT_CODES,
    ("panel", "delinquency_bucket"): BUCKETS,
    ("panel", "credit_state"): BUCKETS,
    ("loans", "credit_score_band"): [label for label, _ in CREDIT_SCORE_BANDS] + ["Unknown"],
    ("loans", "loan_status"): LOAN_STATUSES,
    ("episodes", "outcome"): EPISODE_OUTCOMES,
    ("transitions", "from_state"): ["Current", "30", "60", "Unknown"],
}


def check_not_null(tables: dict, required: dict = None) -> DataFrame:
    """Rows missing a required value, one row per required column (passing ones too)."""
    required = required or REQUIRED_COLUMNS
    parts = []
    for table, cols in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "failing_rows")
                     .select(F.lit(table).alias("table_name"), "column_name", "failing_rows"))
    return _union(parts)


def _key_text(cols):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: dict, keys: dict = None) -> DataFrame:
    """Key values that occur more than once; rows with a NULL key column are ignored."""
    keys = keys or UNIQUE_KEYS
    parts = []
    for table, cols in keys.items():
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        parts.append(tables[table].where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(table).alias("table_name"), _key_text(cols).alias("key_value"), "rows"))
    return _union(parts)


def check_accepted_values(tables: dict, domains: dict = None) -> DataFrame:
    """Values outside their declared domain, with counts; NULL is ignored."""
    domains = domains or ACCEPTED_VALUES
    parts = []
    for table in dict.fromkeys(table for table, _ in domains):
        outside = F.array(*[F.when(~F.col(col).isin(list(values)), F.struct(F.lit(col).alias("column_name"),
                                                                            F.col(col).cast("string").alias("value")))
                            for (name, col), values in domains.items() if name == table])
        parts.append(tables[table].select(F.explode(F.array_compact(outside)).alias("found")).select("found.*")
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return _union(parts)


def check_relationship(perf: DataFrame, origs: DataFrame) -> DataFrame:
    """Loans with performance rows but no origination, with their row counts."""
    return (perf.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(origs.select("loan_id").distinct(), "loan_id", "left_anti"))


def check_early_default(panel: DataFrame) -> DataFrame:
    """Loans that default before their first payment is due."""
    return (panel.where(F.col("is_default_before_first_payment")).groupBy("loan_id")
            .agg(F.max("vintage_year").alias("vintage_year"),
                 F.max("first_payment_month").alias("first_payment_month"),
                 F.max("default_month").alias("default_month")))


KNOWN_STATUS = r"\A([0-9]{1,3}|RA|XX)\z"


def check_status_codes(perf: DataFrame) -> DataFrame:
    """Status codes that are not 1-3 digits, RA or XX, with row counts."""
    code = F.col("delinquency_status_code")
    return (perf.where(code.isNotNull() & ~code.rlike(KNOWN_STATUS))
            .groupBy("delinquency_status_code").agg(F.count(F.lit(1)).alias("row_count")))


def check_episode_outcomes(episodes: DataFrame, panel: DataFrame) -> DataFrame:
    """Episodes whose outcome contradicts the loan's later history."""
    last = panel.groupBy("loan_id").agg(F.max("reporting_month").alias("last_month"))
    o, end, lm = F.col("outcome"), F.col("end_month"), F.col("last_month")
    bad = (((o == "Gap in data") & (lm <= end))
           | (o.isin("Still delinquent", "No further data") & (lm > end)))
    return episodes.join(last, "loan_id").where(bad).select("episode_id", "outcome", "end_month", "last_month")


def check_default_order(panel: DataFrame) -> DataFrame:
    """Loans whose default excluding forbearance comes before their raw default."""
    return (panel.where(F.col("default_month_excl_forbearance") < F.col("default_month"))
            .groupBy("loan_id").agg(F.max("default_month").alias("default_month"),
                                    F.max("default_month_excl_forbearance").alias("default_month_excl_forbearance")))


def check_activity_after_exit(panel: DataFrame) -> DataFrame:
    """Rows a loan reports after its first zero-balance month."""
    exit_month = F.min(F.when(F.col("zero_balance_code").isNotNull(), F.col("reporting_month"))) \
        .over(Window.partitionBy("loan_id"))
    return (panel.select("loan_id", "reporting_month", exit_month.alias("exit_month"))
            .where(F.col("reporting_month") > F.col("exit_month")))


def reconcile(expected: DataFrame, actual: DataFrame, keys) -> DataFrame:
    """Expected rows missing from ``actual`` or differing in it, compared NULL-safely by key.

    Returns the key columns, ``issue`` ('missing' or 'differs') and ``columns``, the names
    of the differing columns joined by ',' in the expected table's column order.
    """
    keys = list(keys)
    values = [c for c in expected.columns if c not in keys]
    act = actual.select(*keys, *[F.col(c).alias(f"_actual_{c}") for c in values],
                        F.lit(True).alias("_present"))
    joined = expected.join(act, keys, "left")
    diffs = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"_actual_{c}")), F.lit(c)) for c in values])
    return (joined.select(*keys,
                          F.when(F.col("_present").isNull(), "missing")
                          .when(diffs != "", "differs").alias("issue"),
                          F.when(F.col("_present").isNotNull(), diffs).alias("columns"))
            .where(F.col("issue").isNotNull()))


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_THRESHOLDS = {"early_default": (0, 20), "status_codes": (0, None),
                    "accepted_values.performance.zero_balance_code": (0, None)}


def quality_report(not_null: DataFrame, unique: DataFrame, accepted: DataFrame, relationship: DataFrame,
                   early_default: DataFrame, status_codes: DataFrame, episode_outcomes: DataFrame,
                   default_order: DataFrame, activity_after_exit: DataFrame) -> DataFrame:
    """One row per check: failures and pass, warn or error status.

    early_default warns above 0 and errors above 20; status_codes and the performance exit
    code domain only warn; every other check errors above 0.
    """
    spark = not_null.sparkSession
    nn = not_null.select(F.concat(F.lit("not_null."), F.col("table_name"), F.lit("."), F.col("column_name"))
                         .alias("check_name"), F.col("failing_rows").alias("failures"))
    uq_names = spark.createDataFrame([(t,) for t in UNIQUE_KEYS], "table_name string")
    uq = (uq_names.join(unique.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")), "table_name", "left")
          .select(F.concat(F.lit("unique."), F.col("table_name")).alias("check_name"),
                  F.coalesce(F.col("n"), F.lit(0)).alias("failures")))
    av_names = spark.createDataFrame([(t, c) for t, c in ACCEPTED_VALUES], "table_name string, column_name string")
    av = (av_names.join(accepted.groupBy("table_name", "column_name").agg(F.sum("rows").alias("n")),
                        ["table_name", "column_name"], "left")
          .select(F.concat(F.lit("accepted_values."), F.col("table_name"), F.lit("."), F.col("column_name"))
                  .alias("check_name"), F.coalesce(F.col("n"), F.lit(0)).alias("failures")))

    def returned(name, df):
        return df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")

    rows = _union([nn, uq, av] + [returned(n, d) for n, d in [
        ("relationship", relationship), ("early_default", early_default), ("status_codes", status_codes),
        ("episode_outcomes", episode_outcomes), ("default_order", default_order),
        ("activity_after_exit", activity_after_exit)]])
    name, fails = F.col("check_name"), F.col("failures")
    status = (F.when((name == "early_default") & (fails > 20), "error")
              .when(name.isin("early_default", "status_codes", "accepted_values.performance.zero_balance_code")
                    & (fails > 0), "warn")
              .when(~name.isin("early_default", "status_codes", "accepted_values.performance.zero_balance_code")
                    & (fails > 0), "error")
              .otherwise("pass"))
    return rows.select("check_name", fails.cast("bigint").alias("failures"), status.alias("status"))


class QualityError(RuntimeError):
    """Raised when a data check reaches its error threshold."""


def raise_on_errors(report: DataFrame) -> None:
    """Fail the build when any check of a quality report has status ``error``."""
    errors = report.where(F.col("status") == "error").select("check_name", "failures").collect()
    if errors:
        listed = ", ".join(f"{r.check_name} ({r.failures})" for r in errors)
        raise QualityError(f"data checks failed: {listed}")
