"""Snapshots of the streamed performance table: same rows, fewer files to read, safe to stop."""

import pytest

from loanbook.plans import jobs, session
from loanbook.streaming import performance_upsert
from tapes_builder import frames, perf_rows


def deliver(spark, folder, *rows):
    frames(spark, [], [row for own in rows for row in own])[1].coalesce(1).write.mode("append").parquet(f"{folder}/in/perf_raw.parquet")
    return performance_upsert.run(spark, f"{folder}/in/perf_raw.parquet*", f"{folder}/out")


def test_more_rows_get_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    deliver(spark, tmp_path, *[perf_rows(f"L{i}", "202001", ["0", "1"]) for i in range(60)])
    found = jobs.stream_performance_upsert(spark, f"{tmp_path}/in")
    assert found.count() == 120
    assert len(found.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions")) == 8


def statuses(table):
    return sorted((r.loan_id, r.reporting_month.month, r.delinquency_status_code) for r in table.collect())


def test_readers_take_the_snapshot_and_newer_batches(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/out"
    deliver(spark, tmp_path, perf_rows("A", "202001", ["0", "1"]), perf_rows("B", "202001", ["0"]))
    columns = deliver(spark, tmp_path, perf_rows("A", "202002", ["2"])).columns
    expected = [("A", 1, "0"), ("A", 2, "2"), ("B", 1, "0")]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(performance_upsert, "_list_snapshot", stop)
        performance_upsert.compact(spark, root)
    assert statuses(performance_upsert.current(spark, root)) == expected

    assert performance_upsert.compact(spark, root) == performance_upsert.compact(spark, root) == 1
    folded = performance_upsert.current(spark, root)
    assert statuses(folded) == expected and folded.columns == columns
    assert all("/snapshots/" in file for file in folded.inputFiles() if "/batches/batch_id=" not in file)

    table = deliver(spark, tmp_path, perf_rows("B", "202001", ["3", "4"]))
    expected = [("A", 1, "0"), ("A", 2, "2"), ("B", 1, "3"), ("B", 2, "4")]
    assert statuses(table) == expected
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan  # older batches are not read
    assert performance_upsert.compact(spark, root) == 2
    assert statuses(performance_upsert.current(spark, root)) == expected
