"""Command-line runner for the file-to-file jobs.

    python -m cabtrail.plans.cli airport-revenue SEGMENT_LOGS TRIPS_OUT TOTAL_OUT OVER_TIME_OUT
    python -m cabtrail.plans.cli reconstruct SEGMENT_LOGS TRIPS_OUT
    python -m cabtrail.plans.cli total-revenue TRIPS TOTAL_OUT
    python -m cabtrail.plans.cli revenue-over-time TRIPS OVER_TIME_OUT
    python -m cabtrail.plans.cli daily-revenue TRIPS DAILY_OUT
    python -m cabtrail.plans.cli distances ENDPOINT_FILES OUT

Inputs are text files or folders of them; with ``--lines-table`` an input is a
Parquet table of ``file_name, line_no, line`` instead.  ``airport-revenue`` also
takes the rules for joining pieces, proximity, GPS errors and fares as options.  Outputs replace earlier
output.  Stages run in order; the first failure prints the error and exits
with status 1.
"""

from __future__ import annotations

import argparse
import sys

from cabtrail.plans import jobs
from cabtrail.session import CHECKPOINT_CONF, build_session
from cabtrail.sources.segment_log import read_text_lines
from cabtrail.sources.stored_trips import read_stored_trips


def _lines(spark, path: str, as_table: bool):
    return spark.read.parquet(path) if as_table else read_text_lines(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cabtrail")
    parser.add_argument("--lines-table", action="store_true", help="inputs are Parquet line tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables, which endpoint matching needs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, args in {
        "airport-revenue": ["segments", "trips_out", "total_out", "over_time_out"],
        "reconstruct": ["segments", "trips_out"],
        "total-revenue": ["trips", "total_out"],
        "revenue-over-time": ["trips", "over_time_out"],
        "daily-revenue": ["trips", "daily_out"],
        "distances": ["endpoints", "out"],
    }.items():
        p = sub.add_parser(name)
        for a in args:
            p.add_argument(a)
    rules = sub.choices["airport-revenue"]
    rules.add_argument("--stitcher", choices=jobs.STITCHERS, default="time", help="join pieces in time order or by equal endpoints")
    rules.add_argument("--geometry", choices=("line", "segment"), default="line")
    rules.add_argument("--too-fast-rule", choices=("all", "any"), default="all")
    rules.add_argument("--distance", choices=("displacement", "path"), default="displacement")
    opts = parser.parse_args(argv)
    spark = build_session(opts.master, **({CHECKPOINT_CONF: opts.checkpoint_dir} if opts.checkpoint_dir else {}))
    try:
        if opts.job == "airport-revenue":
            jobs.airport_revenue_report(
                spark,
                _lines(spark, opts.segments, opts.lines_table),
                opts.trips_out,
                opts.total_out,
                opts.over_time_out,
                stitcher=opts.stitcher,
                geometry=opts.geometry,
                too_fast_rule=opts.too_fast_rule,
                distance=opts.distance,
            )
        elif opts.job == "reconstruct":
            jobs.trip_reconstruction_job(_lines(spark, opts.segments, opts.lines_table), opts.trips_out)
        elif opts.job in ("total-revenue", "revenue-over-time", "daily-revenue"):
            trips = read_stored_trips(_lines(spark, opts.trips, opts.lines_table))
            if opts.job == "total-revenue":
                jobs.airport_total_revenue_job(trips, opts.total_out)
            elif opts.job == "revenue-over-time":
                jobs.revenue_over_time_job(trips, opts.over_time_out)
            else:
                jobs.daily_airport_revenue_job(trips, opts.daily_out)
        elif opts.job == "distances":
            jobs.distance_report(_lines(spark, opts.endpoints, opts.lines_table), opts.out)
    except Exception as exc:  # report the failed stage and stop
        print(f"cabtrail {opts.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
