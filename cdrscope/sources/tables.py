"""Input tables stored as ``<folder>/<name>.parquet``.

Reading through these helpers keeps the scans lazy, so Catalyst prunes the
columns and pushes the filters of every job down to the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCT_RECORDS = "acct_records"
CDR_LINES = "cdr_lines"
OUTAGE_LIST = "outage_list"
STATS_HISTORY = "stats_history"
SESSION_COUNTS = "session_counts"
ELEMENT_SCORES = "element_scores"
EVENTS = "events"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
