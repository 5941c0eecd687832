"""Reference SQL for the batch jobs, written for DuckDB.

Each file in ``sql/`` states in plain SQL what one job returns, over the
input tables registered as views under their own names.  The test suite
runs both and compares the rows; the SQL is deliberately written without
the Spark plans' rewrites (for example, burst merging walks each element's
events with a recursive query, and the baselines use ``avg`` and
``stddev_pop`` over a range join).
"""

from __future__ import annotations

import functools
import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Job name -> SQL file (without extension) that states its result.
SQL_FOR_JOB = {
    "cdr_file_ingest": "file_records",
    "cdr_stats": "element_statistics",
    "session_monitor": "open_sessions_per_element",
    "anomaly_monitor": "element_event_log",
    "cdr_file_main_job": "file_statistics",
    "cdr_file_anomaly_job": "file_event_log",
    "sessions_report": "sessions_report_rows",
    "rate_events_report": "rate_events_with_ids",
    "archive_time_slice": "archive_slices",
    "outage_filtered_stats": "outage_filtered_statistics",
    "stats_history_upsert": "merged_statistics_history",
    "stats_history_dedup": "deduplicated_statistics_history",
    "cdr_reject_counts": "file_reject_counts",
    "pair_sessions": "paired_event_records",
    "session_count_history": "open_session_history",
    "rolling_rate_stats": "rolling_rate_baseline",
    "sigma_scores": "rate_sigma_scores",
    "sigma_events": "stored_sigma_events",
    "event_debounce": "debounced_stored_events",
    "event_log": "stored_event_log",
    "anomaly_monitor_debounced": "debounced_element_event_log",
    "cdr_stats_from_events": "event_log_statistics",
    "topology_enrich": "record_topology",
    "cdr_classify": "record_kinds",
    "cdr_counters": "element_counters",
    "cdr_stats_by_arrival": "element_statistics_by_arrival",
    "rate_change_filled": "gap_filled_statistics",
    "silent_elements": "silent_buckets",
    "threshold_alerts": "threshold_alert_rows",
    "active_sessions": "open_sessions",
    "active_sessions_by_arrival": "open_sessions_by_arrival",
    "sessions_by_server": "open_sessions_per_server",
    "session_monitor_by_arrival": "open_sessions_per_element_by_arrival",
    "sessions_per_dslam": "open_sessions_per_dslam",
    "latest_snapshot": "latest_session_snapshot",
    "sessions_per_bras": "latest_sessions_per_bras",
    "topology_tree": "session_topology_tree",
    "rate_change_events": "rate_change_levels",
    "rate_change_events_strong": "rate_change_levels_strong",
    "event_series": "rate_event_series",
    "stats_freshness": "statistics_freshness",
    "dslam_index": "dslam_ids",
    "event_drilldown": "first_dslam_rate_history",
    "element_overview": "element_health",
    "stop_cause_mix": "stop_causes",
    "traffic_volume_history": "hourly_traffic",
    "bras_reboot_events": "server_reboots",
    "late_record_forecast": "late_records",
    "server_load_history": "server_session_history",
    "session_ledger": "session_summaries",
    "stale_sessions": "replaced_sessions",
    "reconnect_times": "carrier_reconnects",
    "stats_history_rollup": "hourly_statistics",
    "ratio_events_report": "ratio_events",
    "anomaly_job_snapshots": "anomaly_snapshots",
}

# Live jobs whose final result, once every record has arrived and every
# bucket has closed, equals a batch result -> SQL file stating it.
SQL_FOR_STREAM = {
}

# The rate-history report's SQL charts this DSLAM.
RATE_HISTORY_SQL = "busiest_dslam_rate_history"
RATE_HISTORY_DSLAM = "10.0.7.254/2"


@functools.cache
def sql_text(file_stem: str) -> str:
    """The text of ``sql/<file_stem>.sql``."""
    with open(os.path.join(SQL_DIR, f"{file_stem}.sql"), encoding="utf-8") as handle:
        return handle.read()
