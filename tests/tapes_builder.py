"""Builds small raw origination and performance tables for tests.

All loans, servicers and sellers here are made up for the tests; the rows only follow the
tape layouts.
"""

from loanbook.layouts import ORIGINATION_FIELDS, PERFORMANCE_FIELDS, raw_schema


def add_months(yyyymm: str, n: int) -> str:
    y, m = int(yyyymm[:4]), int(yyyymm[4:])
    idx = y * 12 + m - 1 + n
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


def orig_row(loan_id, vintage=2019, score="760", first_payment="201903", ltv="80", dti="30", upb="300000",
             **fields):
    row = {f: None for f in ORIGINATION_FIELDS}
    row.update({"credit_score": score, "first_payment_date": first_payment, "orig_ltv": ltv, "orig_dti": dti,
                "orig_upb": upb, "loan_id": loan_id, "orig_cltv": ltv, "orig_interest_rate": "4.250",
                "orig_loan_term": "360", "loan_purpose": "P", "channel": "R", "occupancy_status": "P",
                "first_time_homebuyer_flag": "N", "property_state": "CA", "property_type": "SF",
                "number_of_borrowers": "2", "number_of_units": "1", "seller_name": "TEST SELLER",
                "vantage_score": "9999",
                "maturity_date": add_months(first_payment, 359) if str(first_payment).isdigit() else None,
                "postal_code": "95100", "mi_pct": "000", "amortization_type": "FRM", "interest_only_flag": "N"})
    row.update(fields)
    row["vintage_year"] = vintage
    row["source_file"] = f"sample_orig_{vintage}.txt"
    return row


def perf_rows(loan_id, first_month, statuses, vintage=2019, upb="100000", exit_code=None, events=None,
              skip=()):
    """Monthly rows from ``first_month``, one per status; ``events`` maps a month
    (YYYYMM) to extra raw fields; ``skip`` lists month offsets left out."""
    events = events or {}
    rows = []
    for i, status in enumerate(statuses):
        if i in skip:
            continue
        month = add_months(first_month, i)
        last = i == len(statuses) - 1
        row = {f: None for f in PERFORMANCE_FIELDS}
        row.update({"loan_id": loan_id, "reporting_period": month, "delinquency_status": status,
                    "current_upb": "0" if (last and exit_code) else upb, "loan_age": str(i),
                    "remaining_months_to_maturity": str(360 - i), "current_interest_rate": "4.250",
                    "servicer_name": "TEST SERVICER"})
        if last and exit_code:
            row["zero_balance_code"] = exit_code
            row["zero_balance_date"] = month
        row.update(events.get(month, {}))
        row["vintage_year"] = vintage
        row["source_file"] = f"sample_svcg_{vintage}.txt"
        rows.append(row)
    return rows


def frames(spark, origs, perfs):
    """(orig_raw, perf_raw) DataFrames of the given rows, in the raw schemas."""
    o_schema, p_schema = raw_schema("origination"), raw_schema("performance")
    o = spark.createDataFrame([tuple(r[f.name] for f in o_schema.fields) for r in origs], o_schema)
    p = spark.createDataFrame([tuple(r[f.name] for f in p_schema.fields) for r in perfs], p_schema)
    return o, p
