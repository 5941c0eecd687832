"""Runners write their tables, read back equal to the jobs, and reruns add no copies."""

import glob
import json
import os

from pyspark.sql import functions as F

from cdrscope.operators import sessions
from cdrscope.plans import jobs, runs
from cdrscope.sources import lines as line_source
from cdrscope.sources import sinks
from conftest import data_root

SMALL = "sf0.001"


def _dir(name=SMALL):
    return os.path.join(data_root(), name)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


def test_cdr_scan_numbers_lines_of_each_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as handle:
        handle.write("first\r\n\nthird,x\n")
    with open(os.path.join(folder, "b.txt"), "w", newline="") as handle:
        handle.write("only line without newline")
    got = sorted((os.path.basename(f), n, line)
                 for f, n, line in line_source.cdr_scan(spark, folder).collect())
    assert got == [("a.txt", 1, "first\r"), ("a.txt", 2, ""), ("a.txt", 3, "third,x"),
                   ("b.txt", 1, "only line without newline")]


def test_main_job_writes_tables_and_rerun_adds_no_copies(spark, scratch_dir):
    source = os.path.join(_dir(), "cdr_lines.parquet")
    paths = runs.run_main_job(spark, source, scratch_dir)
    lines = spark.read.parquet(source).count()
    records = spark.read.parquet(paths["records"])
    quarantine = spark.read.parquet(paths["quarantine"])
    assert records.count() + quarantine.count() == lines
    assert set(r.reject_reason for r in quarantine.select("reject_reason").distinct().collect()) <= {
        "field_count", "bad_number", "bad_timestamp"}
    expected = _rows(jobs.cdr_file_main_job(spark, _dir()))
    history = sinks.read_stats_history(spark, paths["stats_history"])
    assert _rows(history) == expected
    counts = spark.read.parquet(paths["session_counts"])
    file_records = jobs.cdr_file_ingest(spark, _dir())
    assert _rows(counts) == _rows(sessions.session_monitor(file_records))

    runs.run_main_job(spark, source, scratch_dir)
    again = sinks.read_stats_history(spark, paths["stats_history"])
    assert _rows(again) == expected


def test_anomaly_job_writes_snapshots(spark, scratch_dir):
    source = os.path.join(_dir("sf0.01"), "cdr_lines.parquet")
    for _ in range(2):
        paths = runs.run_anomaly_job(spark, source, scratch_dir)
    log = spark.read.schema("bras string, dslam string, events array<struct<time_millis:bigint,sigma:double>>") \
        .json(paths["event_log"])
    expected = jobs.cdr_file_anomaly_job(spark, _dir("sf0.01"))
    assert _rows(log) == _rows(expected)
    scores = spark.read.option("header", True).csv(paths["scores"])
    assert scores.columns == ["bras", "dslam", "time_millis", "cdr_rate", "mean", "stdev", "sigma"]
    assert scores.count() > 0
    counts = spark.read.option("header", True).csv(paths["session_counts"])
    assert counts.columns == ["time_millis", "bras", "dslam", "sessions"]


def test_history_dedup_and_upsert_in_place(spark, scratch_dir):
    history = os.path.join(scratch_dir, "stats_history")
    stored = spark.read.parquet(os.path.join(_dir(), "stats_history.parquet"))
    (stored.withColumn("day", F.date_format(F.timestamp_millis("time_millis"), "yyyy-MM-dd"))
     .write.partitionBy("day").parquet(history))
    repaired = runs.run_stats_dedup(spark, history)
    keys = stored.select("time_millis", "bras", "dslam").distinct().count()
    assert repaired.count() == keys
    assert sinks.read_stats_history(spark, history).count() == keys

    records = spark.read.parquet(os.path.join(_dir(), "acct_records.parquet"))
    expected = _rows(jobs.stats_history_upsert(spark, _dir()))
    runs.run_stats_upsert(spark, records, history)
    assert _rows(sinks.read_stats_history(spark, history)) == expected
    runs.run_stats_upsert(spark, records, history)
    assert _rows(sinks.read_stats_history(spark, history)) == expected


def test_time_slices_keep_every_line(spark, scratch_dir):
    # sf0.01 has blank and comment lines, which have no time.
    source = os.path.join(_dir("sf0.01"), "cdr_lines.parquet")
    out = os.path.join(scratch_dir, "slices")
    runs.run_time_slices(spark, source, out)
    written = spark.read.text(out)
    assert written.count() == spark.read.parquet(source).count()
    expected = jobs.archive_time_slice(spark, _dir("sf0.01")).groupBy("slice").count()
    got = written.groupBy("slice").count()
    assert _rows(got) == _rows(expected)
    assert any("__HIVE_DEFAULT_PARTITION__" in p for p in glob.glob(os.path.join(out, "*")))


def test_report_documents(spark, scratch_dir):
    counts = spark.read.parquet(os.path.join(_dir("sf0.01"), "session_counts.parquet"))
    stats = spark.read.parquet(os.path.join(_dir("sf0.01"), "stats_history.parquet"))
    paths = runs.run_reports(spark, counts, stats, scratch_dir, "10.0.7.254/2")

    def load(path):
        return json.loads(sinks.read_report_json(path))

    sessions_doc = load(paths["sessions"])
    latest = jobs.latest_snapshot(spark, _dir("sf0.01")).collect()
    assert sorted(map(tuple, sessions_doc["sessionsPerDslam"])) == sorted(tuple(r) for r in latest)
    assert sum(s for _, s in sessions_doc["sessionsPerBras"]) == sum(r.sessions for r in latest)

    events_doc = load(paths["rate_events"])
    index = jobs.dslam_index(spark, _dir("sf0.01")).collect()
    assert events_doc["dslamMap"] == {str(r.dslam_id): r.dslam for r in index}
    assert len(events_doc["events"]) == jobs.rate_events_report(spark, _dir("sf0.01")).count()
    assert events_doc["maxTime"] == 0

    history_doc = load(paths["rate_history"])
    assert history_doc["dslam"] == "10.0.7.254/2"
    rows = jobs.rate_history_report(spark, _dir("sf0.01"), dslam="10.0.7.254/2").collect()
    assert [tuple(p) for p in history_doc["cdrRates"]] == [tuple(r) for r in rows]


def test_anomaly_monitor_snapshots_from_records(spark, scratch_dir):
    records = jobs.topology_enrich(spark, _dir("sf0.01"))
    paths = runs.run_anomaly_monitor(spark, records, scratch_dir, debounce=True)
    log = spark.read.schema("bras string, dslam string, events array<struct<time_millis:bigint,sigma:double>>") \
        .json(paths["event_log"])
    assert _rows(log) == _rows(jobs.anomaly_monitor_debounced(spark, _dir("sf0.01")))
    scores = spark.read.schema("bras string, dslam string, time_millis bigint, cdr_rate double, "
                               "mean double, stdev double, sigma double").option("header", True) \
        .csv(paths["scores"])
    assert scores.count() == jobs.sigma_scores(spark, _dir("sf0.01")).count()


def test_report_documents_of_empty_tables(spark, scratch_dir):
    counts = spark.createDataFrame([], "time_millis long, bras string, dslam string, sessions long")
    stats = spark.createDataFrame([], "time_millis long, bras string, dslam string, cdr_rate double, "
                                      "rate_change double, start_ratio double, short_stop_ratio double")
    paths = runs.run_reports(spark, counts, stats, scratch_dir, "10.0.0.1/2")
    assert json.loads(sinks.read_report_json(paths["sessions"])) == {"sessionsPerDslam": [], "sessionsPerBras": []}
    assert json.loads(sinks.read_report_json(paths["rate_events"])) == {"dslamMap": {}, "events": [], "maxTime": None}
    assert json.loads(sinks.read_report_json(paths["rate_history"])) == {"cdrRates": [], "dslam": "10.0.0.1/2"}
