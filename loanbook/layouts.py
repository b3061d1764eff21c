"""Tape layouts and value domains of the loan data.

The tapes are positional: the field order below is the order of the pipe-separated
pieces of every line. All raw fields are text.
"""

from pyspark.sql import types as T

# Origination tape fields, in tape order (31 fields).
ORIGINATION_FIELDS = [
    "credit_score", "first_payment_date", "first_time_homebuyer_flag", "maturity_date", "msa",
    "mi_pct", "number_of_units", "occupancy_status", "orig_cltv", "orig_dti", "orig_upb",
    "orig_ltv", "orig_interest_rate", "channel", "prepayment_penalty_flag", "amortization_type",
    "property_state", "property_type", "postal_code", "loan_id", "loan_purpose", "orig_loan_term",
    "number_of_borrowers", "seller_name", "super_conforming_flag", "pre_harp_loan_id",
    "program_indicator", "harp_indicator", "property_valuation_method", "interest_only_flag",
    "vantage_score",
]

# Monthly performance (servicing) tape fields, in tape order (35 fields).
PERFORMANCE_FIELDS = [
    "loan_id", "reporting_period", "current_upb", "delinquency_status", "loan_age",
    "remaining_months_to_maturity", "defect_settlement_date", "modification_flag",
    "zero_balance_code", "zero_balance_date", "current_interest_rate",
    "current_non_interest_bearing_upb", "last_paid_installment_date", "mi_recoveries",
    "net_sales_proceeds", "non_mi_recoveries", "total_expenses", "legal_costs",
    "maintenance_costs", "taxes_and_insurance", "miscellaneous_expenses", "actual_loss",
    "cumulative_modification_cost", "interest_rate_step_flag", "payment_deferral_flag",
    "estimated_ltv", "zero_balance_removal_upb", "delinquent_accrued_interest",
    "delinquency_due_to_disaster", "borrower_assistance_status", "current_month_modification_cost",
    "interest_bearing_upb", "mi_cancellation_flag", "servicer_name", "bankruptcy_cramdown_costs",
]

LAYOUTS = {"origination": ORIGINATION_FIELDS, "performance": PERFORMANCE_FIELDS}


def raw_schema(kind: str) -> T.StructType:
    """All-text schema of a tape kind, plus the loader's vintage_year and source_file."""
    fields = [T.StructField(name, T.StringType(), True) for name in LAYOUTS[kind]]
    fields += [T.StructField("vintage_year", T.IntegerType(), True),
               T.StructField("source_file", T.StringType(), True)]
    return T.StructType(fields)


# Zero balance codes: why a loan left the book.
PREPAID_CODE = "01"
LOSS_EXIT_CODES = ["02", "03", "09"]
KNOWN_EXIT_CODES = ["01", "02", "03", "09", "15", "16", "96"]

# Delinquency buckets and credit states, in display order.
BUCKETS = ["Current", "30", "60", "90", "120+", "REO", "Prepaid", "Defaulted", "Removed", "Unknown"]
DELINQUENT_BUCKETS = ["30", "60", "90", "120+"]
ROLL_FROM_BUCKETS = ["Current", "30", "60", "90", "120+"]
ABSORBING_STATES = ["Defaulted", "Prepaid", "Removed"]

LOAN_STATUSES = ["Prepaid", "Loss exit", "Removed", "Active, defaulted", "Active"]

# Episode outcomes, in the order the outcome rule tests them.
EPISODE_OUTCOMES = ["Still delinquent", "No further data", "Gap in data", "Cured", "Paid off",
                    "REO", "Loss exit", "Removed", "Unknown status"]

# Band labels with their lower edges; NULL values band as "Unknown".
CREDIT_SCORE_BANDS = [("<620", None), ("620-679", 620), ("680-719", 680), ("720-759", 720),
                      ("760+", 760)]
LTV_BANDS = [("<=60", None), ("61-80", 61), ("81-90", 81), (">90", 91)]
DTI_BANDS = [("<=36", None), ("37-43", 37), (">43", 44)]
UNKNOWN_BAND = "Unknown"


def transient_states(default_months: int = 3) -> list:
    """Credit states a loan can leave: the buckets below the default threshold."""
    return ["Current", "30", "60", "90", "120+"][:default_months]


def forecast_states(default_months: int = 3) -> list:
    """Markov states in matrix order: transient states, then the absorbing ones."""
    return transient_states(default_months) + ABSORBING_STATES
