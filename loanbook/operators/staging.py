"""Typing of the raw tapes.

The raw tables hold every field as delivered text. Staging is a single projection per
table: safe casts, sentinel and range nulling, label decoding and month parsing. It
neither filters nor deduplicates, so it runs as one narrow, fully pipelined stage next
to the Parquet scan and only reads the columns it needs.
"""

from pyspark.sql import DataFrame, functions as F

from loanbook.functions import (blank_to_null, decode, flag_in, null_if, strip, to_decimal,
                                to_int, within, yes_flag, yyyymm_to_date)
from loanbook.operators import sqlparts as q

# Label of each origination letter code, as published in the tape documentation.
LOAN_PURPOSE_LABELS = {"P": "Purchase", "C": "Cash-out refinance", "N": "No cash-out refinance",
                       "R": "Refinance, not specified"}
CHANNEL_LABELS = {"R": "Retail", "B": "Broker", "C": "Correspondent", "T": "TPO, not specified"}
OCCUPANCY_LABELS = {"P": "Primary residence", "S": "Second home", "I": "Investment"}
FIRST_TIME_BUYER = {"Y": True, "N": False}

SCORE_RANGE = (300, 850)
RATIO_SENTINEL = 999
COUNT_SENTINEL = 99


def _first_time_buyer(c):
    code = strip(c)
    expr = None
    for key, value in FIRST_TIME_BUYER.items():
        expr = F.when(code == key, F.lit(value)) if expr is None else expr.when(code == key, F.lit(value))
    return expr


def origination_numbers() -> dict:
    """Typed numeric origination columns, by output name."""
    return {
        "credit_score": within(to_int("credit_score"), *SCORE_RANGE),
        "vantage_score": within(to_int("vantage_score"), *SCORE_RANGE),
        "orig_dti": null_if(to_int("orig_dti"), RATIO_SENTINEL),
        "orig_ltv": null_if(to_int("orig_ltv"), RATIO_SENTINEL),
        "orig_cltv": null_if(to_int("orig_cltv"), RATIO_SENTINEL),
        "mi_pct": null_if(to_int("mi_pct"), RATIO_SENTINEL),
        "number_of_borrowers": null_if(to_int("number_of_borrowers"), COUNT_SENTINEL),
        "number_of_units": null_if(to_int("number_of_units"), COUNT_SENTINEL),
        "orig_loan_term": to_int("orig_loan_term"),
        "orig_upb": to_decimal("orig_upb", 14, 2),
        "orig_interest_rate": to_decimal("orig_interest_rate", 7, 3),
    }


def origination_codes() -> dict:
    """Decoded origination code columns, by output name."""
    return {
        "loan_purpose": decode("loan_purpose", LOAN_PURPOSE_LABELS),
        "channel": decode("channel", CHANNEL_LABELS),
        "occupancy_status": decode("occupancy_status", OCCUPANCY_LABELS),
        "is_first_time_homebuyer": _first_time_buyer("first_time_homebuyer_flag"),
        "is_interest_only": yes_flag("interest_only_flag"),
        "is_harp": yes_flag("harp_indicator"),
        "is_super_conforming": yes_flag("super_conforming_flag"),
        "property_type": F.nullif(blank_to_null("property_type"), F.lit(str(COUNT_SENTINEL))),
    }


def clean_numerics(orig_raw: DataFrame) -> DataFrame:
    """Origination numbers with sentinels and out-of-range scores as NULL; one row per input row."""
    cols = origination_numbers()
    return orig_raw.select(strip("loan_id").alias("loan_id"),
                           *[cols[n].alias(n) for n in
                             ["credit_score", "vantage_score", "orig_dti", "orig_ltv", "orig_cltv",
                              "mi_pct", "number_of_borrowers", "number_of_units", "orig_loan_term",
                              "orig_upb", "orig_interest_rate"]])


def decode_codes(orig_raw: DataFrame) -> DataFrame:
    """Origination letter codes as labels and booleans; one row per input row."""
    cols = origination_codes()
    return orig_raw.select(strip("loan_id").alias("loan_id"),
                           *[cols[n].alias(n) for n in
                             ["loan_purpose", "channel", "occupancy_status", "is_first_time_homebuyer",
                              "is_interest_only", "is_harp", "is_super_conforming", "property_type"]])


def parse_delinquency_columns(c="delinquency_status") -> dict:
    """Trimmed status code, months delinquent (1-3 digits only) and the REO flag."""
    code = strip(c)
    return {
        "delinquency_status_code": code,
        "months_delinquent": F.when(code.rlike(r"\A[0-9]{1,3}\z"), code.cast("int")),
        "is_reo_acquisition": code == F.lit("RA"),
    }


def parse_delinquency(perf_raw: DataFrame) -> DataFrame:
    """One row per distinct raw status value (NULL once) with its parsed parts."""
    return (perf_raw.select(F.col("delinquency_status").alias("raw_status")).distinct()
            .select("raw_status", *[e.alias(n) for n, e in
                                    parse_delinquency_columns("raw_status").items()]))


ORIGINATION_MONTH_FIELDS = ["first_payment_date", "maturity_date"]
PERFORMANCE_MONTH_FIELDS = ["reporting_period", "zero_balance_date", "defect_settlement_date",
                            "last_paid_installment_date"]


def parse_months(orig_raw: DataFrame, perf_raw: DataFrame) -> DataFrame:
    """Every distinct non-null raw month text of both tapes with its parsed month.

    Each month field is unpivoted and pre-deduplicated per table (partial aggregation keeps
    the shuffle to distinct values), then the two are merged.
    """
    def texts(df, fields):
        return (df.select(F.explode(F.array(*[F.col(f) for f in fields])).alias("raw_text"))
                .where(F.col("raw_text").isNotNull()).distinct())

    both = texts(orig_raw, ORIGINATION_MONTH_FIELDS).unionByName(texts(perf_raw, PERFORMANCE_MONTH_FIELDS))
    return both.distinct().select("raw_text", yyyymm_to_date("raw_text").alias("month"))


def stage_originations(orig_raw: DataFrame) -> DataFrame:
    """The typed 29-column origination table; no filter, no deduplication."""
    n, c = origination_numbers(), origination_codes()
    return orig_raw.select(
        strip("loan_id").alias("loan_id"),
        F.col("vintage_year").cast("int").alias("vintage_year"),
        yyyymm_to_date("first_payment_date").alias("first_payment_month"),
        yyyymm_to_date("maturity_date").alias("maturity_month"),
        n["credit_score"].alias("credit_score"),
        n["vantage_score"].alias("vantage_score"),
        n["orig_dti"].alias("orig_dti"),
        n["number_of_borrowers"].alias("number_of_borrowers"),
        c["is_first_time_homebuyer"].alias("is_first_time_homebuyer"),
        n["orig_upb"].alias("orig_upb"),
        n["orig_interest_rate"].alias("orig_interest_rate"),
        n["orig_loan_term"].alias("orig_loan_term"),
        n["orig_ltv"].alias("orig_ltv"),
        n["orig_cltv"].alias("orig_cltv"),
        n["mi_pct"].alias("mi_pct"),
        c["loan_purpose"].alias("loan_purpose"),
        c["channel"].alias("channel"),
        blank_to_null("amortization_type").alias("amortization_type"),
        c["is_interest_only"].alias("is_interest_only"),
        c["is_harp"].alias("is_harp"),
        c["is_super_conforming"].alias("is_super_conforming"),
        c["occupancy_status"].alias("occupancy_status"),
        c["property_type"].alias("property_type"),
        n["number_of_units"].alias("number_of_units"),
        blank_to_null("property_state").alias("property_state"),
        blank_to_null("msa").alias("msa"),
        blank_to_null("postal_code").alias("postal_code_3"),
        blank_to_null("seller_name").alias("seller_name"),
        F.col("source_file"),
    )


def stage_performance(perf_raw: DataFrame, keep=()) -> DataFrame:
    """The typed 24-column loan-month table; no filter, no deduplication. Columns named in
    ``keep`` follow unchanged."""
    dq = parse_delinquency_columns()
    return perf_raw.select(
        strip("loan_id").alias("loan_id"),
        F.col("vintage_year").cast("int").alias("vintage_year"),
        yyyymm_to_date("reporting_period").alias("reporting_month"),
        to_int("loan_age").alias("loan_age"),
        to_int("remaining_months_to_maturity").alias("remaining_months_to_maturity"),
        to_decimal("current_upb", 14, 2).alias("current_upb"),
        to_decimal("current_interest_rate", 7, 3).alias("current_interest_rate"),
        dq["delinquency_status_code"].alias("delinquency_status_code"),
        dq["months_delinquent"].alias("months_delinquent"),
        dq["is_reo_acquisition"].alias("is_reo_acquisition"),
        blank_to_null("zero_balance_code").alias("zero_balance_code"),
        yyyymm_to_date("zero_balance_date").alias("zero_balance_month"),
        to_decimal("zero_balance_removal_upb", 14, 2).alias("zero_balance_removal_upb"),
        blank_to_null("borrower_assistance_status").alias("borrower_assistance_status"),
        yes_flag("delinquency_due_to_disaster").alias("is_disaster_delinquency"),
        flag_in("payment_deferral_flag", ["C"]).alias("is_deferral_month"),
        flag_in("payment_deferral_flag", ["C", "P"]).alias("has_payment_deferral"),
        flag_in("modification_flag", ["Y", "P"]).alias("is_modified"),
        to_decimal("actual_loss", 14, 2).alias("actual_loss"),
        to_decimal("net_sales_proceeds", 14, 2).alias("net_sales_proceeds"),
        to_decimal("total_expenses", 14, 2).alias("total_expenses"),
        null_if(to_int("estimated_ltv"), RATIO_SENTINEL).alias("estimated_ltv"),
        blank_to_null("servicer_name").alias("servicer_name"),
        F.col("source_file"),
        *keep,
    )


# --- Reference SQL (DuckDB) over the raw tables -------------------------------------------------

def _sql_origination_numbers() -> dict:
    return {
        "credit_score": q.within(q.to_int("credit_score"), *SCORE_RANGE),
        "vantage_score": q.within(q.to_int("vantage_score"), *SCORE_RANGE),
        "orig_dti": f"nullif({q.to_int('orig_dti')}, 999)",
        "orig_ltv": f"nullif({q.to_int('orig_ltv')}, 999)",
        "orig_cltv": f"nullif({q.to_int('orig_cltv')}, 999)",
        "mi_pct": f"nullif({q.to_int('mi_pct')}, 999)",
        "number_of_borrowers": f"nullif({q.to_int('number_of_borrowers')}, 99)",
        "number_of_units": f"nullif({q.to_int('number_of_units')}, 99)",
        "orig_loan_term": q.to_int("orig_loan_term"),
        "orig_upb": q.to_decimal("orig_upb", 14, 2),
        "orig_interest_rate": q.to_decimal("orig_interest_rate", 7, 3),
    }


def _sql_origination_codes() -> dict:
    ftb = q.strip("first_time_homebuyer_flag")
    return {
        "loan_purpose": q.decode("loan_purpose", LOAN_PURPOSE_LABELS),
        "channel": q.decode("channel", CHANNEL_LABELS),
        "occupancy_status": q.decode("occupancy_status", OCCUPANCY_LABELS),
        "is_first_time_homebuyer": f"(CASE {ftb} WHEN 'Y' THEN true WHEN 'N' THEN false END)",
        "is_interest_only": q.flag_in("interest_only_flag", ["Y"]),
        "is_harp": q.flag_in("harp_indicator", ["Y"]),
        "is_super_conforming": q.flag_in("super_conforming_flag", ["Y"]),
        "property_type": f"nullif({q.blank_to_null('property_type')}, '99')",
    }


def _sql_select(cols: dict, names) -> str:
    return ",\n  ".join(f"{cols[n]} AS {n}" for n in names)


_SQL_NUM = _sql_origination_numbers()
_SQL_CODE = _sql_origination_codes()
_SQL_DQ_CODE = q.strip("delinquency_status")

CLEAN_NUMERICS_SQL = (
    f"SELECT {q.strip('loan_id')} AS loan_id,\n  "
    + _sql_select(_SQL_NUM, ["credit_score", "vantage_score", "orig_dti", "orig_ltv", "orig_cltv",
                             "mi_pct", "number_of_borrowers", "number_of_units", "orig_loan_term",
                             "orig_upb", "orig_interest_rate"])
    + "\nFROM orig_raw"
)

DECODE_CODES_SQL = (
    f"SELECT {q.strip('loan_id')} AS loan_id,\n  "
    + _sql_select(_SQL_CODE, ["loan_purpose", "channel", "occupancy_status", "is_first_time_homebuyer",
                              "is_interest_only", "is_harp", "is_super_conforming", "property_type"])
    + "\nFROM orig_raw"
)

PARSE_DELINQUENCY_SQL = f"""
SELECT raw_status,
  {q.strip('raw_status')} AS delinquency_status_code,
  CASE WHEN regexp_full_match({q.strip('raw_status')}, '[0-9]{{1,3}}')
       THEN CAST({q.strip('raw_status')} AS INTEGER) END AS months_delinquent,
  {q.strip('raw_status')} = 'RA' AS is_reo_acquisition
FROM (SELECT DISTINCT delinquency_status AS raw_status FROM perf_raw)
"""

PARSE_MONTHS_SQL = f"""
SELECT raw_text, {q.yyyymm('raw_text')} AS month FROM (
  SELECT first_payment_date AS raw_text FROM orig_raw UNION
  SELECT maturity_date FROM orig_raw UNION
  SELECT reporting_period FROM perf_raw UNION
  SELECT zero_balance_date FROM perf_raw UNION
  SELECT defect_settlement_date FROM perf_raw UNION
  SELECT last_paid_installment_date FROM perf_raw
) WHERE raw_text IS NOT NULL
"""

STAGE_ORIGINATIONS_SQL = f"""
SELECT {q.strip('loan_id')} AS loan_id,
  CAST(vintage_year AS INTEGER) AS vintage_year,
  {q.yyyymm('first_payment_date')} AS first_payment_month,
  {q.yyyymm('maturity_date')} AS maturity_month,
  {_SQL_NUM['credit_score']} AS credit_score,
  {_SQL_NUM['vantage_score']} AS vantage_score,
  {_SQL_NUM['orig_dti']} AS orig_dti,
  {_SQL_NUM['number_of_borrowers']} AS number_of_borrowers,
  {_SQL_CODE['is_first_time_homebuyer']} AS is_first_time_homebuyer,
  {_SQL_NUM['orig_upb']} AS orig_upb,
  {_SQL_NUM['orig_interest_rate']} AS orig_interest_rate,
  {_SQL_NUM['orig_loan_term']} AS orig_loan_term,
  {_SQL_NUM['orig_ltv']} AS orig_ltv,
  {_SQL_NUM['orig_cltv']} AS orig_cltv,
  {_SQL_NUM['mi_pct']} AS mi_pct,
  {_SQL_CODE['loan_purpose']} AS loan_purpose,
  {_SQL_CODE['channel']} AS channel,
  {q.blank_to_null('amortization_type')} AS amortization_type,
  {_SQL_CODE['is_interest_only']} AS is_interest_only,
  {_SQL_CODE['is_harp']} AS is_harp,
  {_SQL_CODE['is_super_conforming']} AS is_super_conforming,
  {_SQL_CODE['occupancy_status']} AS occupancy_status,
  {_SQL_CODE['property_type']} AS property_type,
  {_SQL_NUM['number_of_units']} AS number_of_units,
  {q.blank_to_null('property_state')} AS property_state,
  {q.blank_to_null('msa')} AS msa,
  {q.blank_to_null('postal_code')} AS postal_code_3,
  {q.blank_to_null('seller_name')} AS seller_name,
  source_file
FROM orig_raw
"""

STAGE_PERFORMANCE_SQL = f"""
SELECT {q.strip('loan_id')} AS loan_id,
  CAST(vintage_year AS INTEGER) AS vintage_year,
  {q.yyyymm('reporting_period')} AS reporting_month,
  {q.to_int('loan_age')} AS loan_age,
  {q.to_int('remaining_months_to_maturity')} AS remaining_months_to_maturity,
  {q.to_decimal('current_upb', 14, 2)} AS current_upb,
  {q.to_decimal('current_interest_rate', 7, 3)} AS current_interest_rate,
  {_SQL_DQ_CODE} AS delinquency_status_code,
  CASE WHEN regexp_full_match({_SQL_DQ_CODE}, '[0-9]{{1,3}}') THEN CAST({_SQL_DQ_CODE} AS INTEGER) END
    AS months_delinquent,
  {_SQL_DQ_CODE} = 'RA' AS is_reo_acquisition,
  {q.blank_to_null('zero_balance_code')} AS zero_balance_code,
  {q.yyyymm('zero_balance_date')} AS zero_balance_month,
  {q.to_decimal('zero_balance_removal_upb', 14, 2)} AS zero_balance_removal_upb,
  {q.blank_to_null('borrower_assistance_status')} AS borrower_assistance_status,
  {q.flag_in('delinquency_due_to_disaster', ['Y'])} AS is_disaster_delinquency,
  {q.flag_in('payment_deferral_flag', ['C'])} AS is_deferral_month,
  {q.flag_in('payment_deferral_flag', ['C', 'P'])} AS has_payment_deferral,
  {q.flag_in('modification_flag', ['Y', 'P'])} AS is_modified,
  {q.to_decimal('actual_loss', 14, 2)} AS actual_loss,
  {q.to_decimal('net_sales_proceeds', 14, 2)} AS net_sales_proceeds,
  {q.to_decimal('total_expenses', 14, 2)} AS total_expenses,
  nullif({q.to_int('estimated_ltv')}, 999) AS estimated_ltv,
  {q.blank_to_null('servicer_name')} AS servicer_name,
  source_file
FROM perf_raw
"""
