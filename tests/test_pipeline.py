"""Jobs that write: warehouse build, back-test publication, BI export and the command line."""

import csv
import glob
import os
import tempfile

import pytest

from loanbook.__main__ import main
from loanbook.operators import quality
from loanbook.plans import pipeline
from loanbook.plans.warehouse import warehouse


def csv_rows(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert len(files) == 1
    with open(files[0], newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


@pytest.fixture(scope="module")
def built(spark, sf0001):
    w = warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="warehouse-")
    counts = {r.table_name: r.rows for r in
              pipeline.build_warehouse(spark, w.orig_raw, w.perf_raw, target).collect()}
    return w, target, counts


def test_build_writes_every_table(spark, built):
    w, target, counts = built
    assert list(counts) == pipeline.WAREHOUSE_TABLES
    assert counts["panel"] == w.panel.count()
    assert counts["episodes"] == w.episodes.count()
    assert counts["curves"] == w.curves.count()
    report = spark.read.parquet(os.path.join(target, "quality_report"))
    assert report.where("check_name = 'unique.panel'").collect()[0].status == "pass"


def test_rebuild_gives_same_tables(spark, built):
    w, target, counts = built
    before = sorted(spark.read.parquet(os.path.join(target, "episodes")).collect(), key=lambda r: r.episode_id)
    again = {r.table_name: r.rows for r in
             pipeline.build_warehouse(spark, w.orig_raw, w.perf_raw, target).collect()}
    assert again == counts
    after = sorted(spark.read.parquet(os.path.join(target, "episodes")).collect(), key=lambda r: r.episode_id)
    assert before == after


def test_builds_leave_no_catalog_entry(spark, built):
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("loanbook")]


def test_backtest_table_and_csv(spark, sf0001):
    w = warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="backtest-")
    stored = pipeline.publish_backtest(w.backtest, target)
    rows = csv_rows(os.path.join(target, "markov_backtest_csv"))
    assert rows[0] == stored.columns
    assert len(rows) - 1 == stored.count()
    months = [r[0] for r in rows[1:]]
    assert months == sorted(months)


def test_bi_extracts(spark, sf0001):
    w = warehouse(spark, sf0001)
    target = tempfile.mkdtemp(prefix="extracts-")
    frames = w.extracts()
    written = {r.extract: r.rows for r in pipeline.export_bi_extracts(frames, target).collect()}
    for name, df in frames.items():
        rows = csv_rows(os.path.join(target, name))
        assert written[name] == len(rows) - 1 == df.count()
    curves = csv_rows(os.path.join(target, "vintage_curves"))
    assert curves[0] == ["Vintage", "Credit Band", "Months on Book", "Default Measure", "Cohort Loans",
                         "Loans Observable", "Defaults", "Prepayments"]
    keys = [(r[0], r[1], r[3], int(r[2])) for r in curves[1:]]
    assert keys == sorted(keys)
    outcomes = csv_rows(os.path.join(target, "episode_outcomes"))
    assert outcomes[0][:3] == ["Scope", "Peak Bucket", "Peak Order"]
    order = [(r[0], int(r[2]), -int(r[4])) for r in outcomes[1:]]
    assert order == sorted(order)


def test_command_line_build(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    with pytest.raises(quality.QualityError):  # the stored tables repeat rows, which fails a check
        main(["build", "--raw", sf0001, "--out", out])
    assert os.path.isdir(os.path.join(out, "warehouse", "quality_report"))
    assert main(["build", "--raw", sf0001, "--out", out, "--allow-errors"]) == 0
    assert os.path.isdir(os.path.join(out, "warehouse", "panel"))
    assert main(["load-tapes", "--raw", sf0001, "--out", out]) in (0, 1)
    assert os.path.isdir(os.path.join(out, "tape_load", "perf_raw"))
