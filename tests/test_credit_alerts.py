"""Alerts of a stream in several deliveries, by answers worked out by hand and against the whole table at once."""

from loanbook.operators.staging import stage_performance
from loanbook.plans import session
from loanbook.sources.tables import read_raw
from loanbook.streaming import credit_alerts
from tapes_builder import frames, perf_rows


def alerts_after(spark, folder, *rows):
    frames(spark, [], [row for own in rows for row in own])[1].coalesce(1).write.mode("append").parquet(f"{folder}/in/perf_raw.parquet")
    found = credit_alerts.run(spark, f"{folder}/in/perf_raw.parquet*", f"{folder}/out").collect()
    return sorted((r.loan_id, r.event, r.event_month.month, r.outcome) for r in found)


def test_late_rows_change_and_withdraw_alerts(spark, tmp_path):
    first = alerts_after(spark, tmp_path, perf_rows("A", "202001", ["0", "1", "2", "3"]), perf_rows("B", "202001", ["1", "0", "1"]),
                         perf_rows("C", "202001", ["1", "2", "0"], skip=[1]))
    assert first == [("A", "Default", 4, "90"), ("B", "Episode ended", 2, "Cured"), ("C", "Episode ended", 3, "Gap in data")]
    # A's last month is corrected to current, C's missing month arrives, B is sold at a loss
    second = alerts_after(spark, tmp_path, perf_rows("A", "202004", ["0"]), perf_rows("C", "202002", ["2"]),
                          perf_rows("B", "202004", ["2"], exit_code="03"))
    assert second == [("A", "Episode ended", 4, "Cured"), ("B", "Default", 4, "Defaulted"), ("B", "Episode ended", 2, "Cured"),
                      ("B", "Episode ended", 4, "Loss exit"), ("C", "Episode ended", 3, "Cured")]
    assert alerts_after(spark, tmp_path, perf_rows("A", "202004", ["0"])) == second


def test_more_rows_get_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    found = alerts_after(spark, tmp_path, *[perf_rows(f"L{i}", "202001", ["1", "0"]) for i in range(60)])
    assert found == sorted((f"L{i}", "Episode ended", 2, "Cured") for i in range(60))
    files = spark.read.parquet(f"{tmp_path}/out/alerts").inputFiles()
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions")) == 8


def test_stream_equals_the_whole_table(spark, sf0001, tmp_path):
    rows = read_raw(spark, sf0001, "perf_raw")
    rows.repartition(3).write.parquet(f"{tmp_path}/perf_raw.parquet")
    streamed = credit_alerts.run(spark, f"{tmp_path}/perf_raw.parquet*", f"{tmp_path}/out", max_files_per_trigger=1)
    whole = credit_alerts.find_alerts(stage_performance(rows).where("reporting_month is not null").dropDuplicates())
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect())) and not whole.isEmpty()
