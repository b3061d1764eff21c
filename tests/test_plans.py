"""Plan shape: no Python in the hot path, one shuffle of the loan-months, pushed-down scans."""

import os
import re
import tempfile
from loanbook.plans import jobs, session
from loanbook.plans.warehouse import Warehouse
from loanbook.sources.tables import read_raw
from tapes_builder import frames, orig_row, perf_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = read_raw(spark, sf0001, "perf_raw")
    df = p.where("reporting_period >= '202001'").select("loan_id", "delinquency_status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reporting_period), GreaterThanOrEqual(reporting_period,202001)]" in plan
    assert "ReadSchema: struct<loan_id:string,reporting_period:string,delinquency_status:string>" in plan


def scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>[,\s]", executed_plan(df) + "\n")
    return [{column.split(":")[0] for column in schema.split(",")} for schema in schemas]


def test_profiles_read_only_their_own_columns(spark, sf0001):
    assert {"zero_balance_code"} in scanned_columns(jobs.profile_exit_codes(spark, sf0001))
    assert {"vintage_year", "loan_id", "reporting_month"} in scanned_columns(jobs.profile_vintages(spark, sf0001))


def test_storing_leaves_adaptive_execution_alone_and_notices_changed_tables(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    for months in (["0", "0"], ["0", "0", "1"]):
        for name, df in zip(("orig_raw", "perf_raw"), frames(spark, [orig_row("A")], perf_rows("A", "202001", months))):
            df.write.mode("overwrite").parquet(os.path.join(folder, name + ".parquet"))
        assert jobs.loan_months(spark, folder).count() == len(months)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_a_large_panel_is_dealt_into_more_buckets(spark, sf0001, monkeypatch):
    """No task has to sort more rows than fit in its memory, and the session's settings stay as they were."""
    settings = dict(spark.conf.getAll)
    rows = read_raw(spark, sf0001, "perf_raw").count()
    usual = Warehouse(spark, sf0001).panel
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows // 20)
    dealt = Warehouse(spark, sf0001).panel
    assert len(usual.inputFiles()) <= 8 and len(dealt.inputFiles()) > 16
    assert dealt.exceptAll(usual).isEmpty() and dealt.count() == usual.count()
    assert dict(spark.conf.getAll) == settings
