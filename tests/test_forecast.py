"""Markov forecast: closed-form case, projection against NumPy, thin-row fallback."""

import datetime

import numpy as np
import pytest

from loanbook.layouts import forecast_states
from loanbook.operators import forecast

T = datetime.date(2010, 12, 1)
STATES = forecast_states(3)
TRAILING = "cutoff_month date, vintage_year int, is_in_forbearance boolean, from_state string, to_state string, loans bigint"
START = "cutoff_month date, vintage_year int, credit_state string, loans bigint, actual_defaults bigint, actual_prepays bigint"


def cutoffs(spark, *months):
    return spark.createDataFrame([(m, "back-test") for m in months], "cutoff_month date, run_type string")


def run(spark, trailing_rows, start_rows, months=(T,), min_obs=50):
    cut = cutoffs(spark, *months)
    trailing = spark.createDataFrame(trailing_rows, TRAILING)
    start = spark.createDataFrame(start_rows, START)
    pooled = forecast.transition_matrix(trailing, cut)
    segments = forecast.segment_matrices(trailing, pooled, start, min_obs)
    projection = forecast.project_states(start, pooled, segments)
    v1 = forecast.forecast_pooled(projection, pooled)
    v2 = forecast.forecast_by_vintage(projection, pooled)
    return {"pooled": pooled, "segments": segments, "projection": projection,
            "backtest": forecast.markov_backtest(cut, start, v1, v2)}


def test_closed_form(spark):
    # 1,000 current loans; each month 90% stay current and 10% default; 700 actually defaulted.
    out = run(spark, [(T, 2005, False, "Current", "Current", 900), (T, 2005, False, "Current", "Defaulted", 100)],
              [(T, 2005, "Current", 1000, 700, 0)])
    row = out["backtest"].collect()[0]
    assert row.forecast_defaults_v1 == pytest.approx(717.6)
    assert row.error_pct_v1 == pytest.approx(2.5)
    assert row.forecast_defaults_v2 == pytest.approx(717.6)
    assert row.loans_at_cutoff == 1000 and row.actual_defaults == 700


def test_rows_sum_to_one_and_absorbing_rows_are_identity(spark):
    out = run(spark, [(T, 2005, False, "Current", "30", 3), (T, 2005, True, "30", "Current", 2)],
              [(T, 2005, "Current", 10, 0, 0)])
    sums = {(r.version, r.from_state): r["sum(probability)"]
            for r in out["pooled"].groupBy("version", "from_state").agg({"probability": "sum"}).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())
    cells = {(r.version, r.from_state, r.to_state): r.probability for r in out["pooled"].collect()}
    assert cells[("v1", "Defaulted", "Defaulted")] == 1.0
    assert cells[("v2", "30", "30")] == 1.0  # no counts outside forbearance: identity row
    assert cells[("v1", "30", "Current")] == 1.0


def test_projection_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows, start_rows = [], []
    for vintage in (2001, 2002):
        for frm in STATES[:3]:
            for to in STATES:
                n = int(rng.integers(0, 200))
                if n:
                    rows.append((T, vintage, False, frm, to, n))
        for state in STATES[:3]:
            start_rows.append((T, vintage, state, int(rng.integers(1, 500)), 0, 0))
    out = run(spark, rows, start_rows, min_obs=0)
    got = {(r.version, r.vintage_year, r.state): r.expected_loans for r in out["projection"].collect()}

    def matrix(selected):
        m = np.zeros((6, 6))
        for _, _, _, frm, to, n in selected:
            m[STATES.index(frm), STATES.index(to)] += n
        for i in range(6):
            m[i] = m[i] / m[i].sum() if i < 3 and m[i].sum() > 0 else np.eye(6)[i]
        return m

    def vector(selected):
        v = np.zeros(6)
        for _, _, state, n, _, _ in selected:
            v[STATES.index(state)] += n
        return v

    expected = vector(start_rows) @ np.linalg.matrix_power(matrix(rows), 12)
    for i, s in enumerate(STATES):
        assert got[("v1", None, s)] == pytest.approx(expected[i], rel=1e-9)
    for vintage in (2001, 2002):
        own = [r for r in rows if r[1] == vintage]
        e = vector([r for r in start_rows if r[1] == vintage]) @ np.linalg.matrix_power(matrix(own), 12)
        for i, s in enumerate(STATES):
            assert got[("v2", vintage, s)] == pytest.approx(e[i], rel=1e-9)
        assert sum(got[("v2", vintage, s)] for s in STATES) == pytest.approx(
            sum(r[3] for r in start_rows if r[1] == vintage))


def test_thin_rows_use_pooled_rows(spark):
    rows = [(T, 2001, False, "Current", "Current", 49),
            (T, 2002, False, "Current", "Current", 45), (T, 2002, False, "Current", "Defaulted", 5)]
    out = run(spark, rows, [(T, 2001, "Current", 10, 0, 0), (T, 2002, "Current", 10, 0, 0),
                            (T, 2003, "Current", 10, 0, 0)])
    seg = {(r.vintage_year, r.to_state): (r.probability, r.own_row)
           for r in out["segments"].where("from_state = 'Current'").collect()}
    pooled_default = 5 / 99
    assert seg[(2001, "Defaulted")] == (pytest.approx(pooled_default), False)  # 49 transitions: pooled
    assert seg[(2002, "Defaulted")] == (pytest.approx(0.1), True)  # 50 transitions: its own
    assert seg[(2003, "Defaulted")] == (pytest.approx(pooled_default), False)  # no transitions at all


def test_v2_equals_v1_for_one_vintage_without_forbearance(spark):
    rows = [(T, 2001, False, "Current", "Current", 800), (T, 2001, False, "Current", "30", 150),
            (T, 2001, False, "Current", "Prepaid", 50), (T, 2001, False, "30", "60", 60),
            (T, 2001, False, "30", "Current", 40), (T, 2001, False, "60", "Defaulted", 70)]
    out = run(spark, rows, [(T, 2001, "Current", 500, 10, 5), (T, 2001, "30", 20, 3, 0)])
    row = out["backtest"].collect()[0]
    assert row.forecast_defaults_v1 == row.forecast_defaults_v2
    assert row.monthly_roll_60_to_default_v1 == row.monthly_roll_60_to_default_v2 == 1.0


def test_cutoffs_and_accuracy(spark):
    months = spark.createDataFrame([(datetime.date(2000, 1, 1),), (datetime.date(2003, 6, 1),)], "reporting_month date")
    cut = [(r.cutoff_month, r.run_type) for r in forecast.backtest_cutoffs(months).orderBy("cutoff_month").collect()]
    assert cut == [(datetime.date(2001, 12, 1), "back-test"), (datetime.date(2003, 6, 1), "forward forecast")]
    bt = spark.createDataFrame(
        [(datetime.date(2007, 12, 1), "back-test", -40.0, 10.0), (datetime.date(2010, 12, 1), "back-test", 20.0, -5.0),
         (datetime.date(2011, 12, 1), "back-test", 30.0, None), (datetime.date(2012, 12, 1), "forward forecast", None, None)],
        "cutoff_month date, run_type string, error_pct_v1 double, error_pct_v2 double")
    acc = {r.scope: (r.back_tests, r.median_abs_error_v1, r.median_abs_error_v2)
           for r in forecast.backtest_accuracy(bt).collect()}
    assert acc == {"all back-tests": (3, 30.0, 7.5), "excluding shock years": (2, 25.0, 5.0)}
