"""Every data check finds a violation seeded for it, and the report grades severities."""

import datetime

from loanbook.operators import quality

D = datetime.date


def test_not_null_counts_every_required_column(spark):
    t = {"originations": spark.createDataFrame([("A", 2019, D(2019, 1, 1), None), ("B", None, None, 1.0)],
                                               "loan_id string, vintage_year int, first_payment_month date, orig_upb double")}
    rows = {r.column_name: r.failing_rows for r in
            quality.check_not_null(t, {"originations": ["loan_id", "vintage_year", "first_payment_month", "orig_upb"]})
            .collect()}
    assert rows == {"loan_id": 0, "vintage_year": 1, "first_payment_month": 1, "orig_upb": 1}


def test_unique_reports_duplicated_keys(spark):
    t = {"panel": spark.createDataFrame([("A", D(2019, 1, 1)), ("A", D(2019, 1, 1)), ("A", D(2019, 2, 1)),
                                         (None, D(2019, 1, 1)), (None, D(2019, 1, 1))],
                                        "loan_id string, reporting_month date")}
    rows = [(r.table_name, r.key_value, r.rows) for r in
            quality.check_unique(t, {"panel": ["loan_id", "reporting_month"]}).collect()]
    assert rows == [("panel", "A|2019-01-01", 2)]


def test_accepted_values(spark):
    t = {"performance": spark.createDataFrame([("01",), ("99",), ("99",), (None,), ("1",)], "zero_balance_code string")}
    rows = sorted((r.value, r.rows) for r in
                  quality.check_accepted_values(t, {("performance", "zero_balance_code"): ["01"]}).collect())
    assert rows == [("1", 1), ("99", 2)]


def test_status_codes(spark):
    perf = spark.createDataFrame([("0",), ("007",), ("RA",), ("XX",), ("ZZ",), ("",), ("ra",), ("1234",), (None,)],
                                 "delinquency_status_code string")
    rows = sorted((r.delinquency_status_code, r.row_count) for r in quality.check_status_codes(perf).collect())
    assert rows == [("", 1), ("1234", 1), ("ZZ", 1), ("ra", 1)]


def test_episode_outcomes(spark):
    eps = spark.createDataFrame([("A-1", "A", "Gap in data", D(2019, 5, 1)), ("B-1", "B", "Still delinquent", D(2019, 5, 1)),
                                 ("C-1", "C", "Cured", D(2019, 5, 1))],
                                "episode_id string, loan_id string, outcome string, end_month date")
    pan = spark.createDataFrame([("A", D(2019, 5, 1)), ("B", D(2019, 6, 1)), ("C", D(2019, 6, 1))],
                                "loan_id string, reporting_month date")
    assert sorted(r.episode_id for r in quality.check_episode_outcomes(eps, pan).collect()) == ["A-1", "B-1"]


def test_default_order_and_activity_after_exit(spark):
    pan = spark.createDataFrame([
        ("A", D(2019, 1, 1), D(2019, 3, 1), D(2019, 2, 1), None),
        ("B", D(2019, 1, 1), None, None, "01"),
        ("B", D(2019, 2, 1), None, None, None),
        ("B", D(2019, 3, 1), None, None, "01"),
    ], "loan_id string, reporting_month date, default_month date, default_month_excl_forbearance date, "
       "zero_balance_code string")
    assert [r.loan_id for r in quality.check_default_order(pan).collect()] == ["A"]
    after = sorted((r.loan_id, r.reporting_month) for r in quality.check_activity_after_exit(pan).collect())
    assert after == [("B", D(2019, 2, 1)), ("B", D(2019, 3, 1))]


def test_reconcile_is_null_safe(spark):
    expected = spark.createDataFrame([("A", 1, None), ("B", 2, "x"), ("C", 3, "y"), ("D", 4, None)],
                                     "loan_id string, n int, s string")
    actual = spark.createDataFrame([("A", 1, None), ("B", 2, None), ("C", 4, "z"), ("E", 9, "q")],
                                   "loan_id string, n int, s string")
    rows = sorted((r.loan_id, r.issue, r.columns) for r in quality.reconcile(expected, actual, ["loan_id"]).collect())
    assert rows == [("B", "differs", "s"), ("C", "differs", "n,s"), ("D", "missing", None)]


def test_report_thresholds(spark):
    def frame(n, schema="x int"):
        return spark.createDataFrame([(i,) for i in range(n)], schema)

    not_null = spark.createDataFrame([("panel", "credit_state", 0), ("loans", "loan_id", 2)],
                                     "table_name string, column_name string, failing_rows bigint")
    unique = spark.createDataFrame([("originations", "A", 2)], "table_name string, key_value string, rows bigint")
    accepted = spark.createDataFrame([("performance", "zero_balance_code", "99", 3)],
                                     "table_name string, column_name string, value string, rows bigint")
    report = {r.check_name: (r.failures, r.status) for r in quality.quality_report(
        not_null, unique, accepted, frame(0), frame(21), frame(4), frame(0), frame(1), frame(0)).collect()}
    assert report["not_null.panel.credit_state"] == (0, "pass")
    assert report["not_null.loans.loan_id"] == (2, "error")
    assert report["unique.originations"] == (1, "error")
    assert report["unique.panel"] == (0, "pass")
    assert report["accepted_values.performance.zero_balance_code"] == (3, "warn")
    assert report["accepted_values.loans.loan_status"] == (0, "pass")
    assert report["early_default"] == (21, "error")
    assert report["status_codes"] == (4, "warn")
    assert report["default_order"] == (1, "error")
    assert report["relationship"] == (0, "pass")
