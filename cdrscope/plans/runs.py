"""Job runners that write result tables.

Each runner reads its input, computes with the operators and writes with
the sinks of :mod:`cdrscope.sources.sinks`:

* ``run_ingest``          – records table and quarantine table from record files;
* ``run_stats``           – statistics upserted into the history (retry-safe);
* ``run_session_monitor`` – current open-session counts replacing the old ones;
* ``run_session_ledger``  – one row per session, replacing the table;
* ``run_main_job``        – ingest, statistics and session counts in one run;
* ``run_anomaly_job``     – ingest, then count, score and event-log snapshots;
* ``run_anomaly_monitor`` – the same snapshots from typed records;
* ``run_stats_upsert`` / ``run_stats_dedup`` – history maintenance;
* ``run_time_slices``     – an archive of lines cut into slice folders;
* ``run_reports``         – the JSON report documents;
* ``run_stats_rollup``    – the history condensed to hours.

Parsed records are written once and read back by the later steps, so the
text is parsed a single time and each step starts from a columnar table.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.operators import anomalies, rates, reports, rollup, sessions, successors, topology
from cdrscope.session import use_utc
from cdrscope.sources import lines as line_source
from cdrscope.sources import sinks



def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines from record files (a folder or one file), or from a Parquet lines table.

    A Parquet table must have ``file_name``, ``line_no`` and ``line``.  Lines of
    record files have a place for a number (see :func:`cdrscope.sources.lines.scan_parts`).
    """
    if source.endswith(".parquet"):
        return spark.read.parquet(source).select("file_name", "line_no", "line")
    return line_source.scan_parts(spark, source)


def run_ingest(spark: SparkSession, source: str, records_path: str, quarantine_path: str) -> DataFrame:
    """Parse every line once; accepted records and rejected lines go to two tables.

    Large files are read by several tasks, and every line has its number in its file.

    The validated lines stay on the executors' disks until both tables are
    written, so the text is parsed a single time and nothing is left behind;
    what a lost executor held is parsed again.  Both tables are replaced, so
    rerunning over the same input writes the same rows.  Returns the records
    table as written.
    """
    use_utc(spark)
    kept = line_source.validate_lines(read_lines(spark, source)).persist(StorageLevel.DISK_ONLY)
    validated = kept if source.endswith(".parquet") else line_source.number_lines(kept)
    sinks.replace_table(line_source.accepted_records(validated), records_path)
    sinks.replace_table(line_source.rejected_lines(validated), quarantine_path)
    kept.unpersist()
    return spark.read.parquet(records_path)


def run_stats(spark: SparkSession, records: DataFrame, history_path: str,
              params: rates.StatsParams = rates.StatsParams(),
              thresholds: rates.Thresholds | None = None) -> DataFrame:
    """Upsert statistics of enriched ``records`` into the history table."""
    stats = rates.threshold_alerts(rates.cdr_stats(records, params), thresholds)
    sinks.upsert_stats(spark, stats, history_path)
    return stats


def run_session_monitor(spark: SparkSession, records: DataFrame, sessions_path: str,
                        bucket_seconds: int = 120, drop_stale: bool = False) -> DataFrame:
    """Replace the stored session counts with the current ones.

    With ``drop_stale``, open sessions that their subscriber has replaced don't count.
    """
    stale = successors.stale_sessions(records) if drop_stale else None
    counts = sessions.session_monitor(records, bucket_seconds, stale=stale)
    sinks.replace_session_counts(counts, sessions_path)
    return counts


def run_session_ledger(records: DataFrame, ledger_path: str) -> None:
    """Write one row per session of enriched ``records``, replacing the table."""
    sinks.replace_table(sessions.session_ledger(records), ledger_path)


def run_main_job(spark: SparkSession, source: str, out_dir: str,
                 params: rates.StatsParams = rates.StatsParams(),
                 thresholds: rates.Thresholds | None = None, drop_stale: bool = False) -> dict[str, str]:
    """The main job: ingest record files, then statistics and session counts.

    Writes under ``out_dir``: ``records`` and ``quarantine`` (replaced),
    ``stats_history`` (upserted by key, so a rerun adds no copies) and
    ``session_counts`` (replaced).  Returns the table paths.
    """
    paths = _paths(out_dir, "records", "quarantine", "stats_history", "session_counts")
    records = run_ingest(spark, source, paths["records"], paths["quarantine"])
    run_stats(spark, records, paths["stats_history"], params, thresholds)
    run_session_monitor(spark, records, paths["session_counts"], params.bucket_seconds, drop_stale)
    return paths


def run_anomaly_job(spark: SparkSession, source: str, out_dir: str,
                    params: anomalies.AnomalyParams = anomalies.AnomalyParams(),
                    debounce: bool = False) -> dict[str, str]:
    """The anomaly job: ingest, then text snapshots of counts, scores and the log.

    ``session_counts`` and ``scores`` are CSV, ``event_log`` is JSON lines;
    each replaces the snapshot at the same path.
    """
    paths = _paths(out_dir, "records", "quarantine")
    records = run_ingest(spark, source, paths["records"], paths["quarantine"])
    paths.update(run_anomaly_monitor(spark, records, out_dir, params, debounce))
    return paths


def run_anomaly_monitor(spark: SparkSession, records: DataFrame, out_dir: str,
                        params: anomalies.AnomalyParams = anomalies.AnomalyParams(),
                        debounce: bool = False) -> dict[str, str]:
    """Snapshots of enriched ``records``: session counts, scores and the event log.

    ``session_counts`` and ``scores`` are CSV, ``event_log`` is JSON lines;
    each replaces the snapshot at the same path.
    """
    paths = _paths(out_dir, "session_counts", "scores", "event_log")
    sinks.write_snapshot(sessions.session_monitor(records, params.bucket_seconds), paths["session_counts"])
    # The scores, the log and the latest bucket all come from these counters.
    counters = rates.cdr_counters(records, params.bucket_seconds).persist()
    scores = anomalies.sigma_scores_from_counters(counters, params, anomalies.latest_bucket(counters))
    sinks.write_snapshot(scores.select(*anomalies.SCORE_COLUMNS), paths["scores"])
    sinks.write_snapshot(anomaly_log(counters, scores, params, debounce), paths["event_log"])
    counters.unpersist()
    return paths


def read_anomaly_snapshots(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The stored scores and session counts in one table, told apart by the column snapshot."""
    scores = sinks.read_snapshot(spark, paths["scores"], "bras string, dslam string, time_millis long, "
                                 "cdr_rate double, mean double, stdev double, sigma double")
    counts = sinks.read_snapshot(spark, paths["session_counts"],
                                 "time_millis long, bras string, dslam string, sessions long")
    both = scores.withColumn("snapshot", F.lit("scores")).unionByName(
        counts.withColumn("snapshot", F.lit("sessions")), allowMissingColumns=True)
    return both.select("snapshot", "time_millis", "bras", "dslam", "cdr_rate", "mean", "stdev", "sigma", "sessions")


def anomaly_log(counters: DataFrame, scores: DataFrame, params: anomalies.AnomalyParams,
                debounce: bool) -> DataFrame:
    events = anomalies.sigma_events(scores, params.sigma_threshold)
    if debounce:
        events = anomalies.event_debounce(events, params)
    return anomalies.event_log(events, counters.agg(F.max("time_millis")).scalar(),
                               params.retention_millis)


def run_stats_upsert(spark: SparkSession, records: DataFrame, history_path: str) -> None:
    """Merge statistics recomputed from ``records`` into the stored history."""
    sinks.upsert_stats(spark, rates.cdr_stats(topology.topology_enrich(records)), history_path)


def run_stats_dedup(spark: SparkSession, history_path: str) -> DataFrame:
    """Remove retried-write copies from the stored history."""
    return sinks.dedup_stats_history(spark, history_path)


def run_stats_rollup(spark: SparkSession, history_path: str, rollup_path: str) -> None:
    """Write the history at ``history_path`` as hourly rows; a rerun replaces them."""
    sinks.replace_table(rollup.hourly_stats(sinks.read_stats_history(spark, history_path)), rollup_path)


def run_time_slices(spark: SparkSession, source: str, out_path: str, slice_seconds: int = 600) -> None:
    """Cut an archive of lines into ``slice=<n>`` folders for replay."""
    use_utc(spark)
    sinks.write_time_slices(line_source.time_slices(read_lines(spark, source), slice_seconds), out_path)


def run_reports(spark: SparkSession, counts: DataFrame, stats: DataFrame, out_dir: str,
                dslam: str) -> dict[str, str]:
    """Write the sessions, rate-events, rate-history and ratio-events JSON documents."""
    paths = _paths(out_dir, "sessions", "rate_events", "rate_history", "short_stop_events", "start_events")
    for measure in ("short_stop", "start"):
        sinks.write_report_json(reports.ratio_events_document(stats, measure), paths[f"{measure}_events"])
    sinks.write_report_json(reports.sessions_document(counts), paths["sessions"])
    sinks.write_report_json(reports.rate_events_document(stats), paths["rate_events"])
    sinks.write_report_json(reports.rate_history_document(stats, dslam), paths["rate_history"])
    return paths


def _paths(out_dir: str, *names: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name) for name in names}
