"""Reports, extracts, profiles and forecast inputs against answers worked out by hand, with NULLs, ties and empty groups."""

import datetime

from loanbook.operators import forecast, staging
from tapes_builder import frames, orig_row


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def answers(*rows):
    return sorted(rows, key=str)


def month(text):
    return datetime.date(int(text[:4]), int(text[4:]), 1)


def curves(spark):
    """Vintage 2019 in two score bands, half of the loans observable at month 36; 2020 a month old."""
    return spark.createDataFrame([
        (2019, "<620", 12, 10, 10, 1, 0, 2), (2019, "760+", 12, 30, 30, 2, 1, 3), (2019, "<620", 36, 10, 5, 2, 1, 2),
        (2020, "620-679", 1, 3, 3, 0, 0, 0)],
        "vintage_year int, credit_score_band string, months_on_book long, cohort_loans long, loans_observable long, "
        "cumulative_defaults long, cumulative_defaults_excl_forbearance long, cumulative_prepayments long")


def rolls(spark, rows):
    return spark.createDataFrame([(month(m), *rest) for m, *rest in rows],
                                 "from_month date, from_bucket string, to_bucket string, is_in_forbearance boolean, loans long")


def episodes(spark):
    return spark.createDataFrame([
        ("A", "30", "Cured", False, False, False, 1), ("A", "90", "Paid off", False, True, True, 4),
        ("B", "120+", "Cured", True, True, False, 2), ("C", "90", "Still delinquent", False, True, True, 2)],
        "loan_id string, peak_bucket string, outcome string, had_forbearance boolean, reached_default boolean, "
        "reached_default_excl_forbearance boolean, months_delinquent_in_episode long")


def test_unknown_codes_have_no_label(spark):
    origs = [orig_row("A", loan_purpose="P ", channel="r", occupancy_status="I", first_time_homebuyer_flag="Y"),
             orig_row("B", loan_purpose="9", channel=" ", occupancy_status=None, first_time_homebuyer_flag="9")]
    rows = {r.loan_id: r for r in staging.stage_originations(frames(spark, origs, [])[0]).collect()}
    assert rows["A"].loan_purpose == "Purchase" and rows["A"].occupancy_status == "Investment" and rows["A"].is_first_time_homebuyer is True
    assert [rows["B"][c] for c in ("loan_purpose", "channel", "occupancy_status", "is_first_time_homebuyer")] == [None] * 4


def test_transitions_of_the_year_before_a_cutoff(spark):
    counts = [("201911", "Current", "30", 1), ("201912", "Current", "30", 2), ("202011", "Current", "30", 4), ("202012", "Current", "30", 8),
              ("202006", "Current", "Unknown", 16), ("202006", "90", "Defaulted", 32), ("202006", "60", "Defaulted", 0)]
    transitions = spark.createDataFrame([(month(m), 2019, False, a, b, n) for m, a, b, n in counts],
                                        "from_month date, vintage_year int, is_in_forbearance boolean, from_state string, to_state string, loans long")
    cutoffs = spark.createDataFrame([(month("202012"),), (month("201001"),)], "cutoff_month date")
    assert found(forecast.trailing_transitions(transitions, cutoffs)) == [(month("202012"), 2019, False, "Current", "30", 6)]


def test_loans_at_a_cutoff_and_what_became_of_them(spark):
    at = month("202012")
    panel = spark.createDataFrame([(loan, 2019, at, state) for loan, state in [
        ("A", "Current"), ("B", "Current"), ("C", "Current"), ("D", "Current"), ("E", "Current"), ("F", "Defaulted"), ("G", "60")]],
        "loan_id string, vintage_year int, reporting_month date, credit_state string")
    loans = spark.createDataFrame(
        [("A", month("202101"), "03", month("202102"), False), ("B", month("202112"), None, None, False), ("C", month("202201"), "01", month("202112"), False),
         ("D", month("202101"), None, None, True), ("F", at, None, None, False), ("G", None, "01", month("202201"), False)],
        "loan_id string, default_month date, zero_balance_code string, exit_month date, is_default_before_first_payment boolean")
    cutoffs = spark.createDataFrame([(at,), (month("202603"),)], "cutoff_month date")
    assert found(forecast.starting_population(panel, loans, cutoffs)) == answers((at, 2019, "Current", 3, 2, 1), (at, 2019, "60", 1, 0, 0))
