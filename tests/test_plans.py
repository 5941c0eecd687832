"""Physical-plan properties that keep the jobs fit for large inputs."""

import contextlib
import io
import os
import re

import pytest

from cdrscope.plans import jobs
from cdrscope.plans.reference_sql import SQL_FOR_JOB
from conftest import data_root


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def _dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize("job", sorted(SQL_FOR_JOB))
def test_no_cross_or_nested_loop_joins(spark, job):
    plan = _plan(getattr(jobs, job)(spark, _dir()))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_statistics_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.cdr_stats(spark, _dir()))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert len(schemas) == 1
    for unused in ("login", "phone", "user_ip", "bytes_down", "arrived_at"):
        assert unused not in schemas[0]
    # one shuffle to combine counters, one to order each element's buckets
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2


def test_outage_list_is_broadcast_not_shuffled_against_records(spark):
    plan = _plan(jobs.outage_filtered_stats(spark, _dir()))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_session_monitor_scans_records_once(spark):
    plan = _plan(jobs.session_monitor(spark, _dir()))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_decisions_use_partial_aggregation(spark):
    plan = _plan(jobs.active_sessions(spark, _dir()))
    assert "partial_max" in plan
    assert "RowNumber" not in plan and "row_number" not in plan
