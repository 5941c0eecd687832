"""Command line that writes the three report documents.

Example::

    python -m cdrscope.plans.report_job --sessions /tables/flow/session_counts \
        --stats /tables/flow/stats_history --out /reports --dslam 10.0.0.1/2
"""

from __future__ import annotations

import argparse
import json

from cdrscope.plans.jobs import DEFAULT_REPORT_DSLAM
from cdrscope.plans.runs import run_reports
from cdrscope.session import build_session


def main(argv: list[str] | None = None) -> dict[str, str]:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--sessions", required=True, help="table of stored session counts")
    parser.add_argument("--stats", required=True, help="table of stored statistics")
    parser.add_argument("--out", required=True, help="folder of the documents")
    parser.add_argument("--dslam", default=DEFAULT_REPORT_DSLAM, help="DSLAM of the rate history")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="cdrscope-reports")
    paths = run_reports(spark, spark.read.parquet(args.sessions), spark.read.parquet(args.stats), args.out, args.dslam)
    print(json.dumps(paths))
    return paths


if __name__ == "__main__":
    main()
