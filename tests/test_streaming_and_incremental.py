"""Streaming upsert with a restart, and the incremental panel refresh."""

import os
import tempfile
from loanbook.operators import staging
from loanbook.streaming import performance_upsert
from tapes_builder import frames, perf_rows


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_upsert_survives_restart(spark):
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    rows = perf_rows("L1", "202001", ["0", "0", "1"]) + perf_rows("L2", "202001", ["0", "0"])
    _, first = frames(spark, [], rows[:3])
    _, second = frames(spark, [], rows[3:])
    # A later delivery repeats L1's last month with a new status, repeats a row exactly,
    # and carries a row whose month is junk (made up for the test).
    late = (perf_rows("L1", "202003", ["2"]) + rows[3:4]
            + perf_rows("L3", "202001", ["0"], events={"202001": {"reporting_period": "2020-3"}}))
    _, third = frames(spark, [], late)
    first.coalesce(1).write.parquet(os.path.join(source, "batch1"))
    second.coalesce(1).write.parquet(os.path.join(source, "batch2"))

    def run():
        q = performance_upsert.start(spark, source + "/*", root, max_files_per_trigger=1)
        q.awaitTermination()

    run()
    assert performance_upsert.current(spark, root).count() == 5
    third.coalesce(1).write.parquet(os.path.join(source, "batch3"))
    run()  # restart from the checkpoint: only the new file is read
    run()  # nothing new: nothing changes
    target = performance_upsert.current(spark, root)
    assert target.count() == 5
    assert target.columns == staging.stage_performance(first).columns
    l1 = target.where("loan_id = 'L1' AND reporting_month = DATE'2020-03-01'").collect()[0]
    assert l1.delinquency_status_code == "2"
    assert performance_upsert.quarantine(spark, root).count() == 1


def test_later_file_of_a_micro_batch_wins(spark):
    source, root = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    table = os.path.join(source, "perf_raw.parquet")  # a table written by Spark is a folder of part files
    for age, status in ((0, "3"), (1000, "1"), (2000, "2")):  # seconds before now
        _, rows = frames(spark, [], perf_rows("L1", "202001", [status]))
        rows.coalesce(1).write.mode("append").parquet(table)
        newest = max((os.path.join(table, f) for f in os.listdir(table) if f.endswith(".parquet")), key=os.path.getctime)
        os.utime(newest, (os.path.getctime(newest) - age,) * 2)
    found = performance_upsert.run(spark, table + "*", root).collect()
    assert [r.delinquency_status_code for r in found] == ["3"]
