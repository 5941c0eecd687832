"""Replaced sessions, reconnect times and the hourly history, on rows worked out by hand.

All records and stored rows are made up for the tests.
"""

import json
import os

from pyspark.sql import functions as F

from cdrscope.operators import successors, topology
from cdrscope.plans import runs
from cdrscope.sources import sinks

DAY = 86_400
RECORDS = [
    # Replaced two days later; the session in between started before its last record.
    ("a1", "A", "1", 100, 0, ""), ("a2", "C", "1", 90, 80, "Idle"), ("a3", "A", "1", 2 * DAY + 5, 2 * DAY, ""),
    # A start at the very end of an open session doesn't replace it.
    ("b1", "A", "2", 200, 100, ""), ("b2", "C", "2", 300, 200, "Lost-Carrier"),
    # Reconnected at once, and after 40 seconds; the last one never did.
    ("c1", "C", "3", 500, 400, " Lost-Carrier\t"), ("c2", "C", "3", 600, 500, "Lost-Carrier"),
    ("c3", "C", "3", 700, 640, "Lost-Carrier"),
    # A start after the session's own end is no other session; the phone's next one is, a day later.
    ("d1", "A", "4", 1000, 1010, ""), ("d2", "C", "4", DAY + 20, DAY + 10, "Idle"),
    # Without a phone, nobody is known to have come back.
    ("e1", "A", None, 10, 5, ""), ("e2", "C", None, 20, 15, "Lost-Carrier"),
]


def _records(spark):
    rows = spark.createDataFrame(RECORDS, "session_id string, state string, phone string, last_update long, start_time long, "
                                          "termination_cause string")
    rows = rows.withColumns({name: F.timestamp_seconds(name) for name in ("last_update", "start_time")})
    return topology.topology_enrich(rows.unionByName(rows).withColumns({
        "nas_port": F.lit(8192).cast("long"), "bras": F.lit("b"), "user_ip": F.lit(""), "last_server": F.lit("")}))


def test_replaced_sessions(spark):
    found = {row.session_id: row.replaced_at for row in successors.stale_sessions(_records(spark)).select(
        "session_id", F.unix_seconds("replaced_at").alias("replaced_at")).collect()}
    assert found == {"a1": 2 * DAY, "d1": DAY + 10}


def test_reconnect_times(spark):
    row, = successors.reconnect_times(_records(spark)).collect()
    assert tuple(row) == ("b", "b/2", 5, 2, 20.0, 40.0)


def test_session_counts_without_replaced_sessions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "counts")
    runs.run_session_monitor(spark, _records(spark), path, drop_stale=True)
    assert [row.sessions for row in spark.read.parquet(path).collect()] == [3]
    runs.run_session_monitor(spark, _records(spark), path)
    assert [row.sessions for row in spark.read.parquet(path).collect()] == [5]


def test_hourly_history(spark, scratch_dir):
    hour = 3_600_000
    stored = [(120_000, "b", "b/1", 0.25, 0.0, 0.5, 0.1), (hour, "b", "b/1", 0.5, 0.0, 0.2, 0.4),
              (hour, "b", "b/1", 0.5, 0.0, 0.2, 0.4), (hour + 120_000, "b", "b/1", 5 / 120, 0.0, 1.0, 0.0)]
    history, hourly = os.path.join(scratch_dir, "history"), os.path.join(scratch_dir, "hourly")
    spark.createDataFrame(stored, "time_millis long, bras string, dslam string, cdr_rate double, rate_change double, "
                                  "start_ratio double, short_stop_ratio double").write.parquet(history)
    for _ in range(2):
        runs.run_stats_rollup(spark, history, hourly)
    first, second = spark.read.parquet(hourly).orderBy("time_millis").collect()
    assert (first.time_millis, first.cdr_rate, first.peak_rate, first.rate_change) == (hour, 90 / 3600, 0.5, 0.0)
    assert round(first.start_ratio, 9) == 0.3 and round(first.short_stop_ratio, 9) == 0.3
    assert (second.cdr_rate, second.start_ratio, second.short_stop_ratio) == (5 / 3600, 1.0, 0.0)
    assert round(second.rate_change, 9) == round((5 - 90) / 90, 9)


def test_ratio_event_documents(spark, scratch_dir):
    stats = spark.createDataFrame(
        [(120_000, "b", 'b/"1', 1.0, 0.0, 0.1, 0.5), (240_000, "b", "b/2", 1.0, 0.0, 0.5, 0.3)],
        "time_millis long, bras string, dslam string, cdr_rate double, rate_change double, start_ratio double, "
        "short_stop_ratio double")
    counts = spark.createDataFrame([], "time_millis long, bras string, dslam string, sessions long")
    paths = runs.run_reports(spark, counts, stats, scratch_dir, "b/2")
    names = {"0": 'b/"1', "1": "b/2"}
    assert json.loads(sinks.read_report_json(paths["short_stop_events"])) == {
        "dslamMap": names, "events": [[0, 1, 0.3], [120, 0, 0.5]]}
    assert json.loads(sinks.read_report_json(paths["start_events"])) == {"dslamMap": names, "events": [[120, 0, 0.1]]}
