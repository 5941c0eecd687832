"""Jobs over a folder of input tables.

Each function takes a session and the folder holding the tables
(``acct_records``, ``cdr_lines``, ``outage_list``, ``stats_history``,
``session_counts``, ``element_scores``, ``events``, one Parquet file each)
and returns the job's result as a lazy DataFrame.  The runners in
:mod:`cdrscope.plans.runs` add the writes to result tables.

Settings are the shipped ones: 120-second buckets, stops under 5 seconds
are short, ratios and rate changes need more than 10 records, a three-bucket
baseline, events above 1.3 sigma and a one-day event retention.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.operators import (anomalies, arrivals, pairing, rates, reboots, reports, rollup, sessions, successors,
                                topology, traffic)
from cdrscope.plans import runs
from cdrscope.session import checkpoint_root, use_utc
from cdrscope.sources import lines as line_source
from cdrscope.sources import sinks, tables

DEFAULT_STATS = rates.StatsParams()
DEFAULT_ANOMALY = anomalies.AnomalyParams()
# Settings for records made from the shared event log, whose sessions last
# hours: day-long buckets and one-hour short stops.
EVENT_LOG_STATS = rates.StatsParams(bucket_seconds=86_400, short_stop_seconds=3_600, min_records=10)
# Alert thresholds; the drop threshold is negative so that it can trigger.
DEFAULT_THRESHOLDS = rates.Thresholds(drop=-0.5, rise=0.5, short_ratio=0.15, start_ratio=0.45)
# DSLAM charted by the rate-history report when none is given.
DEFAULT_REPORT_DSLAM = "10.0.0.1/2"
ARCHIVE_SLICE_SECONDS = 600


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return topology.topology_enrich(tables.read(spark, data_dir, tables.ACCT_RECORDS))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read(spark, data_dir, tables.CDR_LINES)


def _file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_source.cdr_parse(_lines(spark, data_dir))


# --- ingest -----------------------------------------------------------------

def cdr_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, typed and placed records of the record-file lines."""
    return _file_records(spark, data_dir)


def cdr_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per record file and reason."""
    return line_source.reject_counts(_lines(spark, data_dir))


def archive_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line with its 600-second slice from the earliest line time."""
    return line_source.time_slices(_lines(spark, data_dir), ARCHIVE_SLICE_SECONDS)


def topology_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accounting record with its slot and DSLAM."""
    return _records(spark, data_dir)


def pair_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting records made from the shared subscriber event log."""
    use_utc(spark)
    return pairing.pair_sessions(tables.read(spark, data_dir, tables.EVENTS))


# --- statistics -------------------------------------------------------------

def cdr_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record labelled start, short stop, long stop or other."""
    use_utc(spark)
    recs = tables.read(spark, data_dir, tables.ACCT_RECORDS)
    return rates.cdr_classify(recs, DEFAULT_STATS.short_stop_seconds) \
        .select("last_update", "session_id", "state", "duration", "kind")


def cdr_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, starts, short and long stops per element and 120-second bucket."""
    return rates.cdr_counters(_records(spark, data_dir), DEFAULT_STATS.bucket_seconds,
                              DEFAULT_STATS.short_stop_seconds)


def cdr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate, rate change, start and short-stop ratios per element and bucket."""
    return rates.cdr_stats(_records(spark, data_dir), DEFAULT_STATS)


def cdr_stats_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics with buckets of arrival time instead of event time."""
    return rates.cdr_stats(_records(spark, data_dir), DEFAULT_STATS, time_col="arrived_at")


def cdr_stats_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics over records made from the event log, with day buckets."""
    use_utc(spark)
    recs = topology.topology_enrich(pairing.pair_sessions(tables.read(spark, data_dir, tables.EVENTS)))
    return rates.cdr_stats(recs, EVENT_LOG_STATS)


def rate_change_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics with each element's silent buckets filled in as zero rows."""
    return rates.stats_with_gaps_filled(_records(spark, data_dir), DEFAULT_STATS)


def silent_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets in which an element that was busy just before sent nothing."""
    return rates.silent_elements(_records(spark, data_dir), DEFAULT_STATS.bucket_seconds,
                                 DEFAULT_STATS.min_records)


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows crossing the rate-change or ratio thresholds."""
    return rates.threshold_alerts(cdr_stats(spark, data_dir), DEFAULT_THRESHOLDS)


def stop_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each termination cause among an element's stops per bucket."""
    return rates.stop_cause_mix(_records(spark, data_dir), DEFAULT_STATS)


def traffic_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Octets per element and hour."""
    return traffic.traffic_volume_history(_records(spark, data_dir))


def bras_reboot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets in which a BRAS dropped many sessions that soon came back."""
    return reboots.bras_reboot_events(_records(spark, data_dir))


def late_record_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that a live job would drop at different allowed latenesses."""
    return arrivals.late_record_forecast(_records(spark, data_dir))


def outage_filtered_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics after removing traffic of out-of-service elements."""
    outages = tables.read(spark, data_dir, tables.OUTAGE_LIST)
    kept = topology.exclude_elements(_records(spark, data_dir), outages)
    return rates.cdr_stats(kept, DEFAULT_STATS)


def stats_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history merged with statistics recomputed from the records."""
    stored = tables.read(spark, data_dir, tables.STATS_HISTORY)
    return sinks.merge_stats(cdr_stats(spark, data_dir), stored)


def stats_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history with retried-write copies removed."""
    stored = tables.read(spark, data_dir, tables.STATS_HISTORY)
    return stored.select(*sinks.STATS_COLUMNS).dropDuplicates(sinks.STATS_KEY)


# --- sessions ---------------------------------------------------------------

def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions still open at the end of the records, decided by event time."""
    return sessions.active_sessions(_records(spark, data_dir))


def active_sessions_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions decided in arrival order, as a live system sees them."""
    return sessions.active_sessions(_records(spark, data_dir), by_arrival=True)


def session_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per element at the end of the data."""
    return sessions.session_monitor(_records(spark, data_dir), DEFAULT_STATS.bucket_seconds)


def session_monitor_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per element, decided in arrival order."""
    open_ = sessions.active_sessions(_records(spark, data_dir), by_arrival=True)
    return sessions.sessions_per_element(open_)


def sessions_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per element and accounting server."""
    open_ = sessions.active_sessions(_records(spark, data_dir))
    return sessions.sessions_per_element(open_, by=("bras", "dslam", "last_server"))


def sessions_per_dslam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per DSLAM (DSLAM names already include their BRAS)."""
    open_ = sessions.active_sessions(_records(spark, data_dir))
    return sessions.sessions_per_element(open_, by=("dslam",))


def session_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per element at the end of every bucket."""
    return sessions.session_count_history(_records(spark, data_dir), DEFAULT_STATS.bucket_seconds)


def server_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per accounting server at the end of every bucket."""
    return sessions.session_count_history(_records(spark, data_dir), DEFAULT_STATS.bucket_seconds,
                                          by=("last_server",))


def session_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session with its subscriber, place, times, traffic and end cause."""
    return sessions.session_ledger(_records(spark, data_dir))


def stale_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions that their subscriber has replaced with another."""
    return successors.stale_sessions(_records(spark, data_dir))


def reconnect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost carriers per element, and how long subscribers took to reconnect."""
    return successors.reconnect_times(_records(spark, data_dir))


# --- anomalies --------------------------------------------------------------

def rolling_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean and population deviation of each element's rate."""
    return anomalies.rolling_rate_stats(_records(spark, data_dir), DEFAULT_ANOMALY)


def sigma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element's rate in deviations from its three-bucket baseline."""
    return anomalies.sigma_scores(_records(spark, data_dir), DEFAULT_ANOMALY)


def anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element's sigma events within the retention, in time order."""
    return anomalies.anomaly_monitor(_records(spark, data_dir), DEFAULT_ANOMALY)


def anomaly_monitor_debounced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly log with bursts merged to their strongest event."""
    return anomalies.anomaly_monitor(_records(spark, data_dir), DEFAULT_ANOMALY, debounce=True)


def anomaly_job_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly job's score and session-count snapshots, written and read back."""
    out = os.path.join(checkpoint_root(spark), f"anomaly-snapshots-{uuid.uuid4().hex}")
    return runs.read_anomaly_snapshots(spark, runs.run_anomaly_monitor(spark, _records(spark, data_dir), out))


def _stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = anomalies.distinct_scores(tables.read(spark, data_dir, tables.ELEMENT_SCORES))
    return anomalies.sigma_events(stored, DEFAULT_ANOMALY.sigma_threshold)


def sigma_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores more than 1.3 deviations from their baseline."""
    return _stored_events(spark, data_dir)


def event_debounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with close-following weaker events merged away."""
    return anomalies.event_debounce(_stored_events(spark, data_dir), DEFAULT_ANOMALY)


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element's stored events within the retention, in time order."""
    scores = tables.read(spark, data_dir, tables.ELEMENT_SCORES)
    as_of = scores.agg(F.max("time_millis")).scalar()
    return anomalies.event_log(_stored_events(spark, data_dir), as_of,
                               DEFAULT_ANOMALY.retention_millis)


def element_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per element: records, open sessions, sigma events.

    Every bucket with records is scored as its own target, so an element's
    record count is the sum of the scored buckets' own totals: volume,
    events and the largest score come from one aggregation of the scores,
    and the records are scanned once for the counters and once (other
    columns) for the sessions.
    """
    recs = _records(spark, data_dir)
    open_counts = sessions.sessions_per_element(sessions.active_sessions(recs)) \
        .withColumnRenamed("sessions", "open_sessions")
    scores = anomalies.sigma_scores_exact(recs, DEFAULT_ANOMALY)
    summary = scores.groupBy("bras", "dslam").agg(
        F.sum(anomalies.BUCKET_TOTAL).cast("bigint").alias("records"),
        F.count_if(anomalies.is_event(scores, DEFAULT_ANOMALY.sigma_threshold)).alias("anomaly_events"),
        F.max(F.abs("sigma")).alias("max_abs_sigma"))
    return (summary
            .join(open_counts, ["bras", "dslam"], "left")
            .select("bras", "dslam", "records",
                    F.coalesce("open_sessions", F.lit(0)).cast("bigint").alias("open_sessions"),
                    F.coalesce("anomaly_events", F.lit(0)).cast("bigint").alias("anomaly_events"),
                    "max_abs_sigma"))


# --- reports ----------------------------------------------------------------

def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.SESSION_COUNTS)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.STATS_HISTORY)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored session counts of the latest snapshot."""
    return reports.latest_snapshot(_counts(spark, data_dir))


def sessions_per_bras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per BRAS in the latest stored snapshot."""
    return reports.sessions_per_bras(_counts(spark, data_dir))


def sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the sessions report: per DSLAM as stored, and per BRAS."""
    return reports.sessions_report(_counts(spark, data_dir))


def topology_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree of current open sessions: DSLAMs under BRAS under Global."""
    return reports.topology_tree(_counts(spark, data_dir))


def rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics rows that are rate drops or rises, with age and level."""
    return reports.rate_change_events(_history(spark, data_dir)).select("age_seconds", "dslam", "level")


def rate_change_events_strong(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate events with rises above 50% at level +2."""
    return reports.rate_change_events(_history(spark, data_dir), strong_rise=True) \
        .select("age_seconds", "dslam", "level")


def rate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate events with age, DSLAM id and level."""
    return reports.rate_events_report(_history(spark, data_dir))


def ratio_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored buckets with many short stops or few starts, with age and DSLAM id."""
    return reports.ratio_events(_history(spark, data_dir), DEFAULT_THRESHOLDS.short_ratio, DEFAULT_THRESHOLDS.start_ratio)


def stats_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored statistics per element and hour."""
    return rollup.hourly_stats(_history(spark, data_dir))


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate events as chart series, one column per level."""
    return reports.event_series(_history(spark, data_dir))


def dslam_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for all stored DSLAMs, in address order."""
    return reports.dslam_index(_history(spark, data_dir))


def stats_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element, the age of its newest stored statistics."""
    return reports.stats_freshness(_history(spark, data_dir))


def rate_history_report(spark: SparkSession, data_dir: str,
                        dslam: str = DEFAULT_REPORT_DSLAM) -> DataFrame:
    """One DSLAM's stored rate over time, oldest first."""
    return reports.rate_history(_history(spark, data_dir), dslam)


def event_drilldown(spark: SparkSession, data_dir: str, dslam_id: int = 0) -> DataFrame:
    """The stored rate history of the DSLAM with the given chart id."""
    return reports.event_drilldown(_history(spark, data_dir), dslam_id)


# --- whole jobs on record files ---------------------------------------------

def cdr_file_main_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the records in the record-file lines."""
    return rates.cdr_stats(_file_records(spark, data_dir), DEFAULT_STATS)


def cdr_file_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly event log of the records in the record-file lines."""
    return anomalies.anomaly_monitor(_file_records(spark, data_dir), DEFAULT_ANOMALY)
