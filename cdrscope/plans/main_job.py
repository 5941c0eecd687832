"""Command line for the main job: record files to statistics and session counts.

Example::

    python -m cdrscope.plans.main_job --input /landing/cdr --out /tables/flow \
        --bucket-seconds 120 --short-stop-seconds 5 --min-records 10

``--input`` is a folder of record files (or a Parquet lines table ending in
``.parquet``).  Under ``--out`` the job writes ``records``, ``quarantine``,
``stats_history`` (upserted by key) and ``session_counts`` (replaced).
Threshold filtering is off unless all four ``--*-threshold`` options are
given.
"""

from __future__ import annotations

import argparse
import json

from cdrscope.operators.rates import StatsParams, Thresholds
from cdrscope.plans.runs import run_main_job
from cdrscope.session import build_session


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    defaults = StatsParams()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of record files or a Parquet lines table")
    parser.add_argument("--out", required=True, help="folder of the result tables")
    parser.add_argument("--bucket-seconds", type=int, default=defaults.bucket_seconds)
    parser.add_argument("--short-stop-seconds", type=int, default=defaults.short_stop_seconds)
    parser.add_argument("--min-records", type=int, default=defaults.min_records)
    parser.add_argument("--drop-threshold", type=float)
    parser.add_argument("--rise-threshold", type=float)
    parser.add_argument("--short-ratio-threshold", type=float)
    parser.add_argument("--start-ratio-threshold", type=float)
    parser.add_argument("--drop-stale", action="store_true",
                        help="don't count open sessions that their subscriber has replaced")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, str]:
    args = parse_args(argv)
    params = StatsParams(args.bucket_seconds, args.short_stop_seconds, args.min_records)
    limits = (args.drop_threshold, args.rise_threshold, args.short_ratio_threshold,
              args.start_ratio_threshold)
    if any(v is not None for v in limits) and None in limits:
        raise SystemExit("give all four alert thresholds or none")
    thresholds = Thresholds(*limits) if all(v is not None for v in limits) else None
    spark = build_session(args.master, app_name="cdrscope-main-job")
    paths = run_main_job(spark, args.input, args.out, params, thresholds, args.drop_stale)
    print(json.dumps(paths))
    return paths


if __name__ == "__main__":
    main()
