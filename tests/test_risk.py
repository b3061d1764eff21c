"""Risk studies on four made-up loans, worked out by hand, and their laws on the stored tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from loanbook.operators import  risk, staging
from loanbook.plans import jobs
from tapes_builder import frames, orig_row, perf_rows


@pytest.fixture(scope="module")
def book(spark):
    amounts = {"actual_loss": "-40000", "zero_balance_removal_upb": "100000"}
    perfs = (perf_rows("RESUMED", "201903", ["0", "1", "2", "3", "0"], events={"201907": {"current_upb": "90000"}})
             + perf_rows("PREPAID", "201903", ["0", "0"], exit_code="01")
             + perf_rows("GAP", "201903", ["0", "1", "0"], skip=(1,))
             + perf_rows("LOSS", "201903", ["0", "3", "4"], exit_code="03", events={"201905": amounts}))
    perfs.append(dict(perfs[-1]))  # the loss exit delivered twice
    return frames(spark, [orig_row(loan) for loan in ("RESUMED", "PREPAID", "GAP", "LOSS")], perfs)


def test_severity_counts_a_repeated_exit_once(book):
    assert risk.loss_severity_rate(staging.stage_performance(book[1])).first().severity == 0.4
    assert risk.loss_severity_rate(staging.stage_performance(book[1].limit(0))).first().severity is None


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_laws_on_stored_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    months = jobs.portfolio_rollforward(spark, folder)
    assert months.count() > 0 and months.where(
        "opening_upb + joined_upb - paydown_upb - prepaid_upb - loss_upb - removed_upb - missing_upb <> closing_upb").count() == 0
    risks = jobs.competing_risks(spark, folder)
    assert risks.count() > 0 and risks.where("abs(survival + default_incidence + prepayment_incidence - 1) > 1e-9").count() == 0
    study = jobs.default_definition_study(spark, folder).where("default_months = 3")
    rates = jobs.profile_default_rates(spark, folder).withColumnRenamed("loans", "all_loans")
    both = study.join(rates, F.equal_null(study.vintage_year, rates.vintage_year))
    assert both.where("loans = all_loans and abs(100 * defaults / loans - default_pct) < 0.0051").count() == rates.count()
    stress = jobs.stress_test_losses(spark, folder).where("run_type = 'forward forecast'")
    pooled = jobs.forecast_pooled(spark, folder).join(stress.select(F.col("scenario_month").alias("cutoff_month")).distinct(), "cutoff_month")
    assert stress.agg(F.sum("expected_defaults")).first()[0] == pytest.approx(pooled.first().forecast_defaults_v1)
