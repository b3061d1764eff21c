"""Edge cases of the panel, episodes, curves and checks on small invented loans."""

import datetime

import pytest

from loanbook.operators import staging
from tapes_builder import frames, orig_row

FORB = {"borrower_assistance_status": "F"}


def d(s):
    return datetime.date(int(s[:4]), int(s[4:6]), 1)


def test_months_parse_strictly(spark):
    # Made-up month texts, some malformed on purpose.
    o, _ = frames(spark, [orig_row("M1", first_payment=t) for t in
                          ["201903", " 201912 ", "2019-3", "201913", "201900", "20193", "2019031"]], [])
    got = [r.first_payment_month for r in staging.stage_originations(o).collect()]
    assert got == [d("201903"), d("201912"), None, None, None, None, None]


def test_numbers_round_half_away_and_sentinels(spark):
    o, _ = frames(spark, [orig_row("N1", dti="12.5", ltv="999", score="9999", upb="abc"),
                          orig_row("N2", dti="-2.5", ltv=" 80", score="700", upb="123.456")], [])
    rows = {r.loan_id: r for r in staging.clean_numerics(o).collect()}
    assert (rows["N1"].orig_dti, rows["N1"].orig_ltv, rows["N1"].credit_score, rows["N1"].orig_upb) == \
        (13, None, None, None)
    assert (rows["N2"].orig_dti, rows["N2"].orig_ltv, rows["N2"].credit_score, float(rows["N2"].orig_upb)) == \
        (-3, 80, 700, 123.46)
