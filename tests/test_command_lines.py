"""Live jobs on raw record files, and the report command."""

import json
import os

from cdrscope.plans import report_job
from cdrscope.sources import sinks

# A made-up record; the port holds slot 5.
LINE = "2026-05-0{day} 00:00:0{second},2026-05-04 00:00:00,s{number},A,p,l,20480,10.0.0.1,1,1,1,10.1.1.1,srv,"


def test_report_command_writes_the_chosen_history(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    paths = report_job.main(["--sessions", os.path.join(tables, "session_counts.parquet"), "--out", scratch_dir,
                             "--stats", os.path.join(tables, "stats_history.parquet"), "--dslam", "10.0.7.254/2"])
    assert json.loads(sinks.read_report_json(paths["rate_history"]))["dslam"] == "10.0.7.254/2"
