"""Command line for the live jobs on Structured Streaming.

Example::

    python -m cdrscope.plans.live_job stats --input /landing/records \
        --out /tables/live --checkpoint /checkpoints/live-stats

Jobs (``--input`` is a folder where files land):

* ``main``     – record files to ``records``, ``quarantine``, ``stats`` and
  ``session_counts`` under ``--out``, all in one go;
* ``ingest``   – record files (text, or Parquet lines with ``--parquet-lines``)
  to ``records`` and ``quarantine`` under ``--out``;
* ``counters`` – closed-bucket counters appended to ``--out``;
* ``stats``    – bucket statistics in ``<out>/stats``;
* ``sessions`` – open sessions per element, replaced in ``--out`` after
  every batch (``--by-dslam`` counts per DSLAM and prints each batch);
* ``history``  – open sessions per element at the end of every bucket, in ``<out>/session_history``;
* ``alarms``   – elements that fell silent, in ``<out>/outage_alarms``;
* ``anomaly``  – scores, events and the event log snapshot under ``--out``;
* ``masked``   – records of in-service elements (``--outages`` names the
  outage list, re-read every batch) landed in ``--out``.

Record inputs are Parquet files of typed records, or raw record files with
``--record-files``.  ``--once`` processes
what has landed and stops; otherwise the query runs until stopped, with a
``--trigger-seconds`` processing-time trigger.
"""

from __future__ import annotations

import argparse
import math

from cdrscope.operators.anomalies import AnomalyParams
from cdrscope.operators.rates import StatsParams, Thresholds
from cdrscope.session import build_session
from cdrscope.streaming import alarms, counters, history, ingest, main_job, scores, sessions
from cdrscope.streaming.sources import line_stream, record_file_stream, record_stream

JOBS = ("main", "ingest", "counters", "stats", "sessions", "history", "alarms", "anomaly", "masked")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--outages", help="outage list table (for the masked job)")
    parser.add_argument("--parquet-lines", action="store_true", help="input holds Parquet lines")
    parser.add_argument("--record-files", action="store_true", help="input holds raw record files")
    parser.add_argument("--bucket-seconds", type=int, default=StatsParams.bucket_seconds)
    parser.add_argument("--short-stop-seconds", type=int, default=StatsParams.short_stop_seconds)
    parser.add_argument("--min-records", type=int, default=StatsParams.min_records)
    parser.add_argument("--drop", type=float, help="keep only statistics that cross a threshold: rate change at or below")
    parser.add_argument("--rise", type=float, help="rate change at or above")
    parser.add_argument("--short-ratio", type=float, help="share of short stops at or above")
    parser.add_argument("--start-ratio", type=float, help="share of starts at or below")
    parser.add_argument("--by-dslam", action="store_true", help="count sessions per DSLAM and print")
    parser.add_argument("--debounce", action="store_true", help="merge bursts of anomaly events")
    parser.add_argument("--allowed-lateness", default=counters.DEFAULT_LATENESS)
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--trigger-seconds", type=int, default=60)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    return parser.parse_args(argv)


def thresholds(args: argparse.Namespace) -> Thresholds | None:
    """The thresholds that were given; the others never apply.  ``None`` keeps every row."""
    given = (args.drop, args.rise, args.short_ratio, args.start_ratio)
    if given == (None,) * 4:
        return None
    never = (-math.inf, math.inf, math.inf, -math.inf)
    return Thresholds(*(default if value is None else value for value, default in zip(given, never)))


def start(args: argparse.Namespace):
    spark = build_session(args.master, app_name=f"cdrscope-live-{args.job}")
    once = bool(args.once)
    every = None if once else args.trigger_seconds
    settings = StatsParams(args.bucket_seconds, args.short_stop_seconds, args.min_records)
    if args.job in ("main", "ingest"):
        lines = line_stream(spark, args.input, args.max_files_per_trigger, text=not args.parquet_lines)
        if args.job == "main":
            return main_job.run_live_main_job(lines, args.out, args.checkpoint, settings, thresholds(args), args.allowed_lateness,
                                              once, every, args.max_files_per_trigger)[-1]
        return ingest.start_ingest(lines, args.out, args.checkpoint, available_now=once, processing_seconds=every)
    read = record_file_stream if args.record_files else record_stream
    records = read(spark, args.input, args.max_files_per_trigger)
    if args.job == "counters":
        return counters.start_counters(records, args.out, args.checkpoint,
                                       bucket_seconds=args.bucket_seconds, short_stop_seconds=args.short_stop_seconds,
                                       allowed_lateness=args.allowed_lateness, available_now=once, processing_seconds=every)
    if args.job == "stats":
        return counters.start_stats(records, args.out, args.checkpoint, settings,
                                    args.allowed_lateness, once, every, thresholds(args))
    if args.job == "history":
        return history.start_session_history(records, args.out, args.checkpoint, args.bucket_seconds,
                                             args.allowed_lateness, once, every)
    if args.job == "alarms":
        return alarms.start_outage_alarms(records, args.out, args.checkpoint, args.bucket_seconds, args.min_records,
                                          args.allowed_lateness, once, every)
    if args.job == "sessions":
        by = ("dslam",) if args.by_dslam else ("bras", "dslam")
        return sessions.start_session_counts(records, args.out, args.checkpoint, by=by,
                                             echo=args.by_dslam, available_now=once, processing_seconds=every,
                                             bucket_seconds=args.bucket_seconds)
    if args.job == "anomaly":
        return scores.start_anomaly(records, args.out, args.checkpoint, AnomalyParams(bucket_seconds=args.bucket_seconds),
                                    args.allowed_lateness, args.debounce, available_now=once, processing_seconds=every)
    if not args.outages:
        raise SystemExit("--outages is required for the masked job")
    return counters.start_outage_mask(records, args.outages, args.out, args.checkpoint, available_now=once, processing_seconds=every)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    query = start(args)
    # The main job runs several queries; the first that ends or fails ends the command.
    query.awaitTermination() if args.once else query.sparkSession.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
