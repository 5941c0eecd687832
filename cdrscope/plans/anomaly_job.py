"""Command line for the anomaly job: record files to count, score and event-log snapshots.

Example::

    python -m cdrscope.plans.anomaly_job --input /landing/cdr --out /tables/anomaly

Under ``--out`` the job writes ``records`` and ``quarantine``, and text
snapshots ``session_counts`` and ``scores`` (CSV) and ``event_log`` (JSON
lines), each replacing the previous snapshot at the same path.
"""

from __future__ import annotations

import argparse
import json

from cdrscope.operators.anomalies import AnomalyParams
from cdrscope.plans.runs import run_anomaly_job
from cdrscope.session import build_session


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    defaults = AnomalyParams()
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder of record files or a Parquet lines table")
    parser.add_argument("--out", required=True, help="folder of the snapshots")
    parser.add_argument("--bucket-seconds", type=int, default=defaults.bucket_seconds)
    parser.add_argument("--window-buckets", type=int, default=defaults.window_buckets)
    parser.add_argument("--sigma-threshold", type=float, default=defaults.sigma_threshold)
    parser.add_argument("--retention-millis", type=int, default=defaults.retention_millis)
    parser.add_argument("--debounce", action="store_true", help="merge bursts of events")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict[str, str]:
    args = parse_args(argv)
    params = AnomalyParams(args.bucket_seconds, args.window_buckets, args.sigma_threshold,
                           args.retention_millis)
    spark = build_session(args.master, app_name="cdrscope-anomaly-job")
    paths = run_anomaly_job(spark, args.input, args.out, params, debounce=args.debounce)
    print(json.dumps(paths))
    return paths


if __name__ == "__main__":
    main()
