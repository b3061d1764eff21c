"""Command line: ``python -m loanbook <command> --raw <folder> [--out <folder>]``.

Commands:
  build       rebuild the eight warehouse tables from the raw tables and run the data checks
  backtest    store the Markov back-test table and CSV, and log the median errors
  extracts    write the four BI extracts as CSV files
  load-tapes  load the deliveries of a tape_lines table into raw tables
  load-files  load delivery folders of tape files (.txt, or packed in .zip) into raw tables

The raw folder holds orig_raw.parquet, perf_raw.parquet and tape_lines.parquet; for load-files
it holds the delivery folders. Outputs go
to --out, or to ``loanbook.output.dir`` / the session's warehouse folder.
"""

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from loanbook.plans import pipeline
from loanbook.plans.session import DEFAULT_MONTHS_CONF, OUTPUT_DIR_CONF, output_dir
from loanbook.plans.warehouse import warehouse
from loanbook.sources import tapes


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="loanbook")
    parser.add_argument("command", choices=["build", "backtest", "extracts", "load-tapes", "load-files"])
    parser.add_argument("--raw", required=True, help="folder of the raw tables")
    parser.add_argument("--out", help="output folder (shared storage on a cluster)")
    parser.add_argument("--allow-errors", action="store_true",
                        help="end a build well even if a data check has status error")
    parser.add_argument("--default-months", type=int, help="months late at which a loan counts as defaulted (3)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = SparkSession.builder.appName(f"loanbook-{args.command}").getOrCreate()
    if args.out:
        spark.conf.set(OUTPUT_DIR_CONF, args.out)
    if args.default_months:
        spark.conf.set(DEFAULT_MONTHS_CONF, args.default_months)
    if args.command == "load-files":
        return report_load(tapes.load_tape_files(spark, args.raw, output_dir(spark, "tape_load")))
    w = warehouse(spark, args.raw)
    if args.command == "build":
        counts = pipeline.build_warehouse(spark, w.orig_raw, w.perf_raw, output_dir(spark, "warehouse"),
                                          w.default_months, fail_on_error=not args.allow_errors)
        counts.show(truncate=False)
    elif args.command == "backtest":
        pipeline.publish_backtest(w.backtest, output_dir(spark, "backtest")).show(truncate=False)
    elif args.command == "extracts":
        pipeline.export_bi_extracts(w.extracts(), output_dir(spark, "bi_extracts")).show(truncate=False)
    else:
        return report_load(tapes.load_tapes(w.tape_lines, output_dir(spark, "tape_load")))
    return 0


def report_load(result: tapes.LoadResult) -> int:
    """Show what was loaded; the exit status is 1 if a delivery was rejected."""
    result.report.show(truncate=False)
    print("rows written:", result.written)
    if not result.ok:
        print("rejected deliveries:", ", ".join(result.rejected), file=sys.stderr)
    return 0 if result.ok else 1


if __name__ == "__main__":
    sys.exit(main())
