"""Hand-worked cases for the boundaries of every rule, on rows built here.

All records, lines and stored rows below are made up for the tests.
"""

import math
import os

import pytest
from pyspark.sql import functions as F

from cdrscope.operators import rates, reports, sessions, topology
from cdrscope.plans import jobs
from cdrscope.sources import lines as line_source
from conftest import data_root

RECORD_DDL = ("last_update long, session_id string, state string, nas_port long, bras string, "
              "duration long, phone string, user_ip string, last_server string, arrived_at long")


def _records(spark, rows):
    """Enriched records from tuples whose times are epoch seconds."""
    df = spark.createDataFrame(rows, RECORD_DDL)
    df = (df.withColumn("last_update", F.timestamp_seconds("last_update"))
          .withColumn("arrived_at", F.timestamp_seconds(F.coalesce("arrived_at", F.col("last_update").cast("long")))))
    return topology.topology_enrich(df)


def _rec(t, sid="s1", state="A", port=8192, bras="10.0.0.1", duration=0, arrived=None):
    return (t, sid, state, port, bras, duration, "555", "172.16.0.1", "server0", arrived)


# --- ingest --------------------------------------------------------------------

BASE = ("2024-01-01 10:00:00,2024-01-01 09:59:00,eth-1,C,555,u@example,8192,10.0.0.1,"
        "900,90,60,172.16.0.1,server0,Idle")


def _variant(**changes):
    fields = BASE.split(",")
    names = line_source.FIELD_NAMES
    for name, value in changes.items():
        fields[names.index(name)] = value
    return ",".join(fields)


INGEST_CASES = [
    ("base", BASE, None),
    ("empty cause", _variant(termination_cause=""), None),
    ("one-space cause", _variant(termination_cause=" "), None),
    ("tabs around login", _variant(login="\tu@example\t"), None),
    ("twelve commas", BASE.rsplit(",", 1)[0], "field_count"),
    ("fourteen commas", BASE + ",extra", "field_count"),
    ("blank line", "", "field_count"),
    ("duration abc", _variant(duration="abc"), "bad_number"),
    ("duration empty", _variant(duration=""), "bad_number"),
    ("padded port", _variant(nas_port=" 8192 "), None),
    ("server and cause empty", _variant(last_server="", termination_cause=""), None),
    ("slash dates", _variant(last_update="2024/01/01 10:00:00", start_time="2024/01/01 09:59:00"), None),
    ("time soon", _variant(last_update="soon"), "bad_timestamp"),
    ("carriage return", BASE + "\r", None),
    ("bad number and bad time", _variant(duration="x", last_update="soon"), "bad_number"),
]


def test_ingest_rules(spark):
    rows = [("f", i + 1, line) for i, (_, line, _) in enumerate(INGEST_CASES)]
    validated = line_source.validate_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {r.line_no: r for r in validated.collect()}
    for i, (label, _, reason) in enumerate(INGEST_CASES):
        assert got[i + 1].reject_reason == reason, label
    base = got[1]
    assert base.nas_port == 8192 and base.duration == 60 and base.termination_cause == "Idle"
    assert got[2].termination_cause == "none"
    assert got[3].termination_cause == ""
    assert got[4].login == "u@example"
    assert got[10].nas_port == 8192
    assert got[11].last_server == "" and got[11].termination_cause == "none"
    assert got[14].termination_cause == "Idle"
    accepted = line_source.accepted_records(validated).filter("line_no = 1").collect()[0]
    assert accepted.dslam == "10.0.0.1/2" and accepted.slot == 2


def test_reject_counts_and_accepted_cover_all_lines(spark):
    data_dir = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(os.path.join(data_dir, "cdr_lines.parquet"))
    accepted = jobs.cdr_file_ingest(spark, data_dir).count()
    rejected = jobs.cdr_reject_counts(spark, data_dir).agg(F.sum("lines")).collect()[0][0]
    assert accepted + rejected == lines.count()


# --- topology ------------------------------------------------------------------

@pytest.mark.parametrize("port,eth,atm", [
    (4095, 0, 0), (4096, 1, 0), (1193046, 291, 18), (16777215, 4095, 255),
    (16777216, 0, 0), (2148676694, 291, 18)])
def test_slot_from_port(spark, port, eth, atm):
    df = _records(spark, [_rec(0, sid="eth 1/0/1", port=port), _rec(0, sid="x-atm-1", port=port),
                          _rec(0, sid="ATM upper", port=port)])
    got = {r.session_id: r.slot for r in df.collect()}
    assert got == {"eth 1/0/1": eth, "x-atm-1": atm, "ATM upper": eth}


def test_outage_mask_normalises_the_list(spark):
    recs = _records(spark, [_rec(0, sid="a", bras="10.0.0.1", port=2 << 12),
                            _rec(0, sid="b", bras="10.0.0.2", port=3 << 12),
                            _rec(0, sid="c", bras="10.0.0.3", port=4 << 12),
                            _rec(0, sid="d", bras="10.0.0.4", port=5 << 12),
                            _rec(0, sid="e", bras=None, port=6 << 12)])
    # Made-up outage entries with odd case, padding, repeats and an unknown kind.
    outages = spark.createDataFrame([(" BRAS ", " 10.0.0.1 "), ("slot", "3"), ("Dslam", "10.0.0.3/4"),
                                     ("dslam", "10.0.0.3/4"), ("vlan", "5"), ("slot", "x")],
                                    "kind string, value string")
    kept = sorted(r.session_id for r in topology.exclude_elements(recs, outages).collect())
    assert kept == ["d", "e"]


# --- sessions ------------------------------------------------------------------

@pytest.mark.parametrize("rows,is_open", [
    ([_rec(10, state="A")], True),
    ([_rec(20, state="C"), _rec(10, state="A")], False),
    ([_rec(20, state="C")], False),
    ([_rec(10, state="A"), _rec(20, state="X")], False),
    ([_rec(10, state="A"), _rec(10, state="C")], False),
    ([_rec(10, state="A"), _rec(10, state="a")], False),
    ([_rec(10, state="A"), _rec(10, state="A")], True),
])
def test_session_decision(spark, rows, is_open):
    got = sessions.active_sessions(_records(spark, rows)).count()
    assert got == (1 if is_open else 0)


def test_session_moves_between_elements(spark):
    recs = _records(spark, [_rec(10, port=1 << 12), _rec(20, port=2 << 12)])
    counts = sessions.sessions_per_element(sessions.active_sessions(recs)).collect()
    assert [(r.dslam, r.sessions) for r in counts] == [("10.0.0.1/2", 1)]


def test_late_start_reopens_only_by_arrival(spark):
    rows = [_rec(20, state="C", arrived=25), _rec(10, state="A", arrived=200)]
    recs = _records(spark, rows)
    assert sessions.active_sessions(recs).count() == 0
    assert sessions.active_sessions(recs, by_arrival=True).count() == 1


def test_session_history_ends_with_the_monitor(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    history = jobs.session_count_history(spark, data_dir)
    last = history.agg(F.max("time_millis")).collect()[0][0]
    at_end = sorted(tuple(r) for r in history.filter(F.col("time_millis") == last).collect())
    monitor = sorted(tuple(r) for r in jobs.session_monitor(spark, data_dir).collect())
    assert at_end == monitor


def test_session_history_carries_quiet_buckets(spark):
    recs = _records(spark, [_rec(10, sid="a"), _rec(130, sid="b"), _rec(500, sid="b", state="C", duration=370)])
    got = sorted((r.time_millis, r.sessions) for r in sessions.session_count_history(recs).collect())
    assert got == [(120000, 1), (240000, 2), (360000, 2), (480000, 2), (600000, 1)]


# --- statistics ----------------------------------------------------------------

def _bucket_records(bucket, total, starts, short, width=60):
    rows = []
    for i in range(total):
        if i < starts:
            state, duration = "A", 0
        elif i < starts + short:
            state, duration = "C", 1
        else:
            state, duration = "C", 100
        rows.append(_rec(bucket * width + i % width, sid=f"s{bucket}-{i}", state=state, duration=duration))
    return rows


F4 = [(0, 20, 14, 2), (1, 8, 4, 4), (2, 40, 8, 20), (4, 28, 21, 0), (5, 49, 49, 0), (6, 10, 5, 5), (7, 11, 11, 0)]
F4_EXPECTED = {  # bucket: rate, change, start ratio, short ratio, level, strong level
    0: (20 / 60, 0.0, 0.7, 0.1, None, None),
    1: (8 / 60, -0.6, 1.0, 0.0, -2, -2),
    2: (40 / 60, 0.0, 0.2, 0.5, None, None),
    4: (28 / 60, -0.3, 0.75, 0.0, -1, -1),
    5: (49 / 60, 0.75, 1.0, 0.0, 1, 2),
    6: (10 / 60, -39 / 49, 1.0, 0.0, -2, -2),
    7: (11 / 60, 0.0, 1.0, 0.0, None, None),
}
PARAMS_60 = rates.StatsParams(bucket_seconds=60, short_stop_seconds=5, min_records=10)


def test_statistics_worked_example(spark):
    rows = [r for spec in F4 for r in _bucket_records(*spec)]
    stats = rates.cdr_stats(_records(spark, rows), PARAMS_60)
    levels = stats.select("*", reports.change_level(F.col("rate_change")).alias("level"),
                          reports.change_level(F.col("rate_change"), True).alias("strong"))
    got = {r.time_millis // 60000 - 1: r for r in levels.collect()}
    assert set(got) == set(F4_EXPECTED)
    for bucket, (rate, change, start, short, level, strong) in F4_EXPECTED.items():
        row = got[bucket]
        assert math.isclose(row.cdr_rate, rate) and math.isclose(row.rate_change, change, abs_tol=1e-12)
        assert math.isclose(row.start_ratio, start) and math.isclose(row.short_stop_ratio, short)
        assert row.level == level and row.strong == strong


def test_statistics_with_gaps_filled(spark):
    rows = [r for spec in F4 for r in _bucket_records(*spec)]
    stats = rates.stats_with_gaps_filled(_records(spark, rows), PARAMS_60)
    got = {r.time_millis // 60000 - 1: r.rate_change for r in stats.collect()}
    assert got[3] == -1.0 and got[4] == 0.0 and len(got) == 8


def test_stop_at_the_limit_is_long(spark):
    recs = _records(spark, [_rec(0, state="C", duration=5), _rec(1, state="C", duration=4),
                            _rec(2, state="C", duration=-3), _rec(3, state="c", duration=1)])
    row = rates.cdr_counters(recs).collect()[0]
    assert (row.total, row.starts, row.short_stops, row.long_stops) == (4, 0, 2, 1)


def test_silent_element_detected(spark):
    rows = _bucket_records(0, 12, 12, 0, width=120) + [_rec(400, sid="other", bras="10.0.0.9")]
    got = [tuple(r) for r in rates.silent_elements(_records(spark, rows)).collect()]
    assert got == [(240000, "10.0.0.1", "10.0.0.1/2", 12)]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_counter_totals_equal_records(spark, table_set):
    data_dir = os.path.join(data_root(), table_set)
    counters = jobs.cdr_counters(spark, data_dir)
    total, parts = counters.agg(F.sum("total"), F.sum(F.col("starts") + F.col("short_stops") + F.col("long_stops"))).collect()[0]
    assert total == spark.read.parquet(os.path.join(data_dir, "acct_records.parquet")).count()
    assert parts <= total


# --- anomalies -----------------------------------------------------------------


def _events(spark, pairs):
    return spark.createDataFrame([("b", "b/1", t * 1000, s) for t, s in pairs],
                                 "bras string, dslam string, time_millis long, sigma double")


F6 = [(10, 1.35), (20, 1.40), (30, -1.67), (40, 1.38), (100, 1.41)]


# --- reports -------------------------------------------------------------------

F7_COUNTS = [(1000, "b1", "b1/9", 7), (2000, "b1", "b1/2", 3), (2000, "b1", "b1/10", 4), (2000, "b2", "b2/1", 5)]


def _counts(spark, rows):
    return spark.createDataFrame(rows, "time_millis long, bras string, dslam string, sessions long")


def test_reports_worked_example(spark):
    counts = _counts(spark, F7_COUNTS)
    assert reports.latest_snapshot(counts).count() == 3
    tree = {r.node: (r.parent, r.sessions) for r in reports.topology_tree(counts).collect()}
    assert tree == {"b1/2": ("b1", 3), "b1/10": ("b1", 4), "b2/1": ("b2", 5), "b1": ("Global", 7),
                    "b2": ("Global", 5), "Global": (None, 12)}
    stats = spark.createDataFrame([(t, b, d, 0.0, 0.0, 1.0, 0.0) for t, b, d, _ in F7_COUNTS],
                                  "time_millis long, bras string, dslam string, cdr_rate double, "
                                  "rate_change double, start_ratio double, short_stop_ratio double")
    index = {r.dslam: r.dslam_id for r in reports.dslam_index(stats).collect()}
    assert index == {"b1/10": 0, "b1/2": 1, "b1/9": 2, "b2/1": 3}


def test_empty_snapshot_tree_has_only_the_root(spark):
    tree = [tuple(r) for r in reports.topology_tree(_counts(spark, [])).collect()]
    assert tree == [("Global", None, 0)]


@pytest.mark.parametrize("change,level,strong", [
    (-0.5, -1, -1), (-0.25, None, None), (0.25, None, None), (0.5, 1, 1), (0.51, 1, 2), (-0.51, -2, -2)])
def test_level_boundaries(spark, change, level, strong):
    row = spark.range(1).select(reports.change_level(F.lit(change)).alias("l"),
                                reports.change_level(F.lit(change), True).alias("s")).collect()[0]
    assert (row.l, row.s) == (level, strong)


# --- slicing -------------------------------------------------------------------

def test_time_slices_worked_example(spark):
    base = 1704103200  # 2024-01-01 10:00:00 UTC
    stamps = [5, 64, 65, 200]
    rows = [("f", i + 1, _variant(last_update=_format(base + s)))
            for i, s in enumerate(stamps)] + [("f", 9, "# comment, not a record")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = sorted((r.line_no, r.slice) for r in line_source.time_slices(lines, 60).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (4, 3), (9, None)]


def _format(seconds):
    import datetime as dt
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def test_reports_accept_an_explicit_as_of(spark):
    stats = spark.createDataFrame([(1000, "b1", "b1/2", 0.5, -0.6, 1.0, 0.0), (61000, "b1", "b1/2", 0.5, 0.3, 1.0, 0.0)],
                                  "time_millis long, bras string, dslam string, cdr_rate double, "
                                  "rate_change double, start_ratio double, short_stop_ratio double")
    ages = sorted(r.age_seconds for r in reports.rate_change_events(stats, as_of_millis=121500).collect())
    assert ages == [60, 120]
    assert [r.age_seconds for r in reports.stats_freshness(stats).collect()] == [0]
    assert [r.age_seconds for r in reports.rate_history(stats, "b1/2", as_of_millis=62999).collect()] == [61, 1]


@pytest.mark.parametrize("job", ["cdr_stats", "session_monitor", "anomaly_monitor_debounced",
                                 "session_count_history", "cdr_file_ingest", "pair_sessions"])
def test_results_do_not_depend_on_partitioning(spark, job):
    data_dir = os.path.join(data_root(), "odd")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)

    def rows():
        df = getattr(jobs, job)(spark, data_dir)
        return sorted((tuple(r) for r in df.collect()), key=repr)
    try:
        spark.conf.set(key, "1")
        single = rows()
        spark.conf.set(key, "13")
        many = rows()
    finally:
        spark.conf.set(key, before)
    assert single == many


def test_drilldown_with_last_and_unknown_ids(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    index = jobs.dslam_index(spark, data_dir).collect()
    last = max(r.dslam_id for r in index)
    dslam = [r.dslam for r in index if r.dslam_id == last][0]
    rows = jobs.event_drilldown(spark, data_dir, dslam_id=last).collect()
    stored = spark.read.parquet(os.path.join(data_dir, "stats_history.parquet")).filter(F.col("dslam") == dslam)
    assert len(rows) == stored.count() > 0 and {r.dslam for r in rows} == {dslam}
    assert jobs.event_drilldown(spark, data_dir, dslam_id=last + 1).count() == 0
    assert jobs.rate_history_report(spark, data_dir, dslam="no/such").count() == 0
