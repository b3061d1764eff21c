"""Forecast intervals, loss allowance, default drivers, underwriting drift and the servicer comparison, on
made-up loans: worked out by hand or compared with a plain computation loan by loan."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.layouts import forecast_states
from loanbook.operators import allowance, drift, drivers, forecast, intervals
from loanbook.plans import jobs

STATES = forecast_states(3)
CUTOFF = date(2010, 12, 1)
CUTOFFS = "cutoff_month date, run_type string"
MOVES = "loan_id string, from_month date, from_state string, to_state string"
START = "cutoff_month date, vintage_year int, credit_state string, loans bigint, actual_defaults bigint"
TRAILING = "cutoff_month date, vintage_year int, is_in_forbearance boolean, from_state string, to_state string, loans bigint"


def test_interval_matches_a_bootstrap_of_single_loans(spark):
    rng = np.random.default_rng(5)
    steps = {"Current": ["Current"] * 17 + ["30"] * 2 + ["Prepaid"], "30": ["Current", "30", "60"], "60": ["30", "Defaulted"]}
    moves = np.zeros((300, 3, 6))
    rows = []
    for loan in range(300):
        state = "Current"
        for month in range(1, 12):
            if state not in steps:
                break
            following = str(rng.choice(steps[state]))
            rows.append((f"L{loan}", date(2010, month, 1), state, following))
            moves[loan, STATES.index(state), STATES.index(following)] += 1
            state = following
    rows += [("LATER", date(2010, 12, 1), "Current", "Defaulted"), ("EARLY", date(2009, 11, 1), "Current", "Defaulted"),
             ("LOST", date(2010, 5, 1), "Current", "Unknown")]  # none of these counts
    loans = {"Current": 400, "30": 40, "60": 5}

    counts = []
    for _ in range(4000):
        total = np.tensordot(rng.poisson(1, 300), moves, 1)
        matrix = np.eye(6)
        matrix[:3] = total / total.sum(axis=1, keepdims=True)
        odds = np.linalg.matrix_power(matrix, 12)[:, STATES.index("Defaulted")]
        counts.append(sum(rng.binomial(n, odds[STATES.index(s)]) for s, n in loans.items()))
    lower, upper = np.percentile(counts, [5, 95])

    pairs = spark.createDataFrame(rows, MOVES)
    other = date(2005, 12, 1)  # a cut-off without any move before it
    cutoffs = spark.createDataFrame([(CUTOFF, "back-test"), (other, "forward forecast")], CUTOFFS)
    start = spark.createDataFrame([(CUTOFF, 2005, s, n, 200 if s == "30" else 0) for s, n in loans.items()]
                                  + [(other, 2005, "Current", 7, 0)], START)
    pooled = spark.createDataFrame([(CUTOFF, 1.5), (other, 0.0)], "cutoff_month date, forecast_defaults_v1 double")

    def run(pairs):
        return {r.cutoff_month: r for r in intervals.forecast_intervals(pairs, cutoffs, start, pooled).collect()}

    got = run(pairs)
    allowed = 1 + 0.15 * (upper - lower)
    assert abs(got[CUTOFF].lower - lower) <= allowed and abs(got[CUTOFF].upper - upper) <= allowed
    assert got[CUTOFF].actual_defaults == 200 and got[CUTOFF].beyond_chance is True and got[CUTOFF].forecast_defaults == 1.5
    assert tuple(got[other])[2:] == (0.0, 0, 0, None, None)
    assert run(pairs.repartition(7, "from_state")) == got


def test_losses_match_a_plain_sum_over_months(spark):
    live = [("A", "Current", "100000.00", "6.000", 24), ("B", "Current", "50000.00", None, None), ("C", "30", None, "5.000", 9),
            ("D", "30", "80000.00", "5.000", 9), ("E", "120+", "70000.00", "5.000", 100), ("F", "Unknown", "10.00", "5.000", 5)]
    panel = spark.createDataFrame([(loan, 2005, CUTOFF, bucket, upb, rate, None, False) for loan, bucket, upb, rate, _ in live]
                                  + [("GONE", 2005, CUTOFF, "Prepaid", "1.00", "5.000", "01", False),
                                     ("EARLY", 2005, CUTOFF, "Current", "1.00", "5.000", None, True)],
                                  "loan_id string, vintage_year int, reporting_month date, delinquency_bucket string, upb string, "
                                  "rate string, zero_balance_code string, is_default_before_first_payment boolean")
    panel = panel.withColumns({"current_upb": F.col("upb").cast("decimal(14,2)"),
                               "current_interest_rate": F.col("rate").cast("decimal(7,3)")})
    terms = spark.createDataFrame([(loan, CUTOFF, term) for loan, *_, term in live],
                                  "loan_id string, reporting_month date, remaining_months_to_maturity int")
    cutoffs = spark.createDataFrame([(CUTOFF, "forward forecast")], CUTOFFS)
    counts = {("Current", "Current"): 90, ("Current", "30"): 10, ("30", "Current"): 40, ("30", "60"): 20, ("60", "Defaulted"): 60}
    trailing = spark.createDataFrame([(CUTOFF, 2005, False, *move, n) for move, n in counts.items()], TRAILING)
    matrices = forecast.transition_matrix(trailing, cutoffs)

    def losses(severity):
        rate = spark.createDataFrame([(severity,)], "severity double")
        return {r.delinquency_bucket: tuple(r)[2:] for r in
                allowance.lifetime_losses(panel, terms, cutoffs, trailing, matrices, rate).collect()}

    matrix = np.eye(6)
    for i, state in enumerate(STATES[:3]):
        row = np.array([counts.get((state, to), 0) for to in STATES])
        matrix[i] = row / row.sum()

    def plain(state, balance, yearly_rate, term, months):
        at, total, owed, rate = np.eye(6)[STATES.index(state)], 0.0, balance, yearly_rate / 1200
        payment = balance / term if rate == 0 else balance * rate / (1 - (1 + rate) ** -term)
        for _ in range(months):
            after = at @ matrix
            total += (after[3] - at[3]) * owed * 0.4
            at, owed = after, owed * (1 + rate) - payment
        return total

    got = losses(0.4)
    assert set(got) == {"Current", "30", "120+", "Unknown"}
    assert got["Current"][:2] == (2, 150000) and got["30"][:2] == (2, 80000)
    rest = plain("Current", 50000, 0, 12, 12)
    assert got["Current"][2:] == pytest.approx((plain("Current", 100000, 6, 24, 12) + rest, plain("Current", 100000, 6, 24, 24) + rest))
    assert got["30"][2:] == pytest.approx((plain("30", 80000, 5, 9, 9),) * 2)
    assert got["120+"][2:] == pytest.approx((28000, 28000)) and got["Unknown"][2:] == (None, None)
    assert all(row[2:] == (None, None) for row in losses(None).values())


def test_planted_effects_are_found():
    rng = np.random.default_rng(3)
    planted = [np.array([-0.5, 0.1, 0.4]), np.array([0.8, -0.8]), np.array([0.3, 0.0, -0.1, -0.2])]
    places = [np.array(p) for p in zip(*np.ndindex(3, 2, 4))]
    exposure = rng.integers(10 ** 6, 10 ** 7, 24)
    events = rng.poisson(exposure * np.exp(-5 + sum(e[p] for e, p in zip(planted, places))))
    found = drivers.fit_effects(exposure, events, places)
    for effects, expected in zip(found, planted):
        assert effects == pytest.approx(expected, abs=0.02) and effects.sum() == pytest.approx(0, abs=1e-9)
    assert not np.concatenate(drivers.fit_effects(exposure, events * 0, places)).any()


def test_drivers_of_few_and_of_no_pairs(spark):
    schema = "vintage_year int, from_month date, months_on_book long, from_state string, to_state string"
    rows = [(2009, date(2010, 1, 1), 12, "Current", "Current"), (2009, date(2010, 2, 1), 13, "30", "Defaulted"),
            (2009, date(2010, 2, 1), -3, "60", "Current"), (2009, date(2010, 2, 1), None, "60", "Defaulted"),
            (2009, date(2010, 2, 1), 5, "Current", "Unknown"), (2009, date(2010, 2, 1), 5, "Defaulted", "Defaulted")]
    pairs = spark.createDataFrame(rows, schema)
    got = {tuple(r)[:5] for r in drivers.default_drivers(pairs).collect()}
    assert got == {("age", 1, 2, 0, 0.0), ("age", 2, 1, 1, 1.0), ("period", 2010, 3, 1, 1 / 3), ("vintage", 2009, 3, 1, 1 / 3)}
    assert drivers.default_drivers(pairs.limit(0)).count() == 0


def test_drift_between_vintages(spark):
    fields = [*drift.NUMBERS, *drift.CODES]
    schema = "vintage_year int, " + ", ".join(f"{f} {'int' if f in drift.NUMBERS else 'string'}" for f in fields)

    def loans(year, scores, purposes):
        return [(year, *[{"credit_score": s, "loan_purpose": p}.get(f) for f in fields]) for s, p in zip(scores, purposes)]

    rows = (loans(2001, [600, 700, None] * 100, ["P", "C", None] * 100)
            + loans(2003, [600, 700, None] * 200, ["P", "C", None] * 200)  # twice as many loans, equal shares
            + loans(2004, [600, 600, 700, None] * 100, ["P", "P", "P", "C"] * 100))
    got = {(r.vintage_year, r.field): r for r in drift.underwriting_drift(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 2 * len(fields)
    assert all(r.distance == 0 and not r.shifted for (year, _), r in got.items() if year == 2003)
    score, purpose = got[2004, "credit_score"], got[2004, "loan_purpose"]
    assert (score.loans, score.previous_loans, score.missing_pct, score.shifted) == (400, 600, 25.0, False)
    assert score.distance == pytest.approx(1 / 12)  # up to 600: 3/4 against 2/3
    assert purpose.distance == pytest.approx(5 / 12) and purpose.shifted  # P: 3/4 against 1/3
    assert got[2004, "channel"].missing_pct == 100


def test_back_test_without_forbearance(spark):
    panel = spark.createDataFrame(
        [("PAID", 2005, CUTOFF, "Current", None, False), ("FELL", 2005, CUTOFF, "Current", date(2011, 12, 1), False),
         ("LATER", 2005, CUTOFF, "30", date(2012, 1, 1), False), ("HELPED", 2005, CUTOFF, "120+", date(2011, 1, 1), False),
         ("OVER", 2005, CUTOFF, "Defaulted", date(2009, 1, 1), False), ("EARLY", 2005, CUTOFF, "Current", None, True)],
        "loan_id string, vintage_year int, reporting_month date, credit_state_excl_forbearance string, "
        "default_month_excl_forbearance date, is_default_before_first_payment boolean")
    cutoffs = spark.createDataFrame([(CUTOFF, "back-test")], CUTOFFS)
    trailing = spark.createDataFrame([(CUTOFF, 2005, False, "Current", "Current", 90), (CUTOFF, 2005, False, "Current", "Defaulted", 10),
                                      (CUTOFF, 2005, True, "Current", "Defaulted", 900)], TRAILING)
    pooled = forecast.transition_matrix(trailing, cutoffs)
    row = forecast.backtest_excl_forbearance(panel.withColumn("credit_state", F.lit("x")), panel, cutoffs, trailing, pooled).first()
    # two current loans: 2 * (1 - 0.9 ** 12) = 1.435; no loan left state 30, so that one stays there
    assert tuple(row) == (CUTOFF, "back-test", 3, 1.4, 1, 43.5, 1, 1)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_laws_on_stored_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    sums = jobs.servicer_benchmark(spark, folder).agg(*[F.sum(c) for c in ("cured", "expected_cured", "worsened", "expected_worsened")]).first()
    assert sums[0] == pytest.approx(sums[1]) and sums[2] == pytest.approx(sums[3])
    effects = jobs.default_drivers(spark, folder).groupBy("dimension").agg(F.sum(F.ln("relative_risk")), F.sum("loan_months")).collect()
    assert len(effects) == 3 and len({r[2] for r in effects}) == 1 and all(abs(r[1]) < 1e-6 for r in effects)
    assert jobs.underwriting_drift(spark, folder).where("distance not between 0 and 1").count() == 0
    ranges = jobs.forecast_intervals(spark, folder)
    assert ranges.count() == jobs.markov_backtest(spark, folder).count() == jobs.backtest_excl_forbearance(spark, folder).count()
    assert ranges.where("lower > upper or lower > forecast_defaults + 1").count() == 0
    assert jobs.lifetime_losses(spark, folder).where("expected_loss_lifetime < expected_loss_12_months").count() == 0
