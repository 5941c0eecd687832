"""Result tables: writing them safely and reading them back.

Tables are Parquet folders on shared storage.

* The statistics history is partitioned by ``day`` (UTC date of
  ``time_millis``).  Writes are upserts by ``(time_millis, bras, dslam)``
  with dynamic partition overwrite: only the days a batch touches are
  rewritten, a retried or repeated write replaces its own rows instead of
  adding copies, and report queries prune to the days they read.  Live jobs
  append closed buckets to the same table.
* Session counts and snapshots are replaced as a whole on every write.

Before a table is rewritten from rows that were read from it, the rows are
materialised with ``DataFrame.checkpoint()`` in the session's checkpoint
folder, which cuts the lineage back to the files being replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.session import checkpoint_root

STATS_KEY = ["time_millis", "bras", "dslam"]
STATS_COLUMNS = ["time_millis", "bras", "dslam", "cdr_rate", "rate_change",
                 "start_ratio", "short_stop_ratio"]
PARTITION_COLUMN = "day"
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _day(time_millis: str = "time_millis"):
    return F.date_format(F.timestamp_millis(F.col(time_millis)), "yyyy-MM-dd")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet result table, or ``None`` when no rows were written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        message = str(exc)
        if any(code in message for code in ("PATH_NOT_FOUND", "Path does not exist",
                                              "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def read_stats_history(spark: SparkSession, path: str) -> DataFrame:
    """The statistics history without its partition column."""
    table = read_table(spark, path)
    if table is None:
        raise FileNotFoundError(path)
    return table.select(*STATS_COLUMNS)


def merge_stats(new_stats: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Every new row, plus one copy of each stored row whose key has no new row.

    Copies among the new rows (a retried input) collapse to one per key.  New
    and stored rows go through one aggregation by key, in which new rows win.
    """
    values = F.struct(*[c for c in STATS_COLUMNS if c not in STATS_KEY])
    rows = new_stats.select(*STATS_KEY, F.struct(F.lit(1).alias("new"), values.alias("values")).alias("row"))
    if stored is not None:
        rows = rows.unionByName(stored.select(
            *STATS_KEY, F.struct(F.lit(0).alias("new"), values.alias("values")).alias("row")))
    return (rows.groupBy(*STATS_KEY).agg(F.max("row").alias("row"))
            .select(*STATS_KEY, "row.values.*").select(*STATS_COLUMNS))


def upsert_stats(spark: SparkSession, new_stats: DataFrame, path: str) -> None:
    """Merge statistics into the history at ``path`` by key, in place.

    Only the day partitions that ``new_stats`` touches are read and
    rewritten.  Rerunning the same write leaves the table unchanged.
    """
    checkpoint_root(spark, fallback_parent=_parent(path))
    new_rows = new_stats.select(*STATS_COLUMNS).withColumn(PARTITION_COLUMN, _day())
    new_rows = new_rows.checkpoint()
    stored = read_table(spark, path)
    # A table that isn't partitioned by day yet is rewritten whole, once.
    by_day = stored is None or PARTITION_COLUMN in stored.columns
    if stored is not None and by_day:
        # The touched days are a few partition values; a literal IN list lets
        # the scan prune to exactly those day folders.
        touched = [r[0] for r in new_rows.select(PARTITION_COLUMN).distinct().collect()]
        stored = stored.filter(F.col(PARTITION_COLUMN).isin(touched))
    merged = merge_stats(new_rows, stored).withColumn(PARTITION_COLUMN, _day())
    merged = merged.checkpoint()
    (merged.hint("rebalance", PARTITION_COLUMN)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if by_day else "static")
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))


def append_history(rows: DataFrame, path: str, may_repeat: bool = False) -> None:
    """Append ``rows`` (time_millis, bras, dslam and more) to the day-partitioned table at ``path``.

    With ``may_repeat``, an earlier attempt may have stored some of the rows; those
    whose key is in the table already are left out.  Only the days of ``rows`` are read for that.
    """
    rows = rows.withColumn(PARTITION_COLUMN, _day())
    stored = read_table(rows.sparkSession, path) if may_repeat else None
    if stored is not None:
        days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
        known = stored.filter(F.col(PARTITION_COLUMN).isin(days)).select(*STATS_KEY)
        rows = rows.join(known, STATS_KEY, "left_anti").select(*rows.columns)
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)


def dedup_stats_history(spark: SparkSession, path: str) -> DataFrame:
    """Remove copies left by retried writes from the history at ``path``.

    Rows with the same key are equal in every column, so one copy is kept
    per key; nothing else changes.  Only the days that hold copies are
    rewritten (found with one aggregation, then pruned with a literal
    partition filter).  Returns the whole repaired history.
    """
    checkpoint_root(spark, fallback_parent=_parent(path))
    stored = read_table(spark, path)
    if stored is None:
        raise FileNotFoundError(path)
    by_day = PARTITION_COLUMN in stored.columns
    if not by_day:
        stored = stored.withColumn(PARTITION_COLUMN, _day())
    copied_days = [r[0] for r in (stored.groupBy(PARTITION_COLUMN, *STATS_KEY).count()
                                  .filter(F.col("count") > 1)
                                  .select(PARTITION_COLUMN).distinct().collect())]
    if copied_days:
        # A table that isn't partitioned by day yet is rewritten whole, once.
        touched = stored.filter(F.col(PARTITION_COLUMN).isin(copied_days)) if by_day else stored
        repaired = (touched.dropDuplicates(STATS_KEY).checkpoint())
        (repaired.select(*STATS_COLUMNS, PARTITION_COLUMN)
         .hint("rebalance", PARTITION_COLUMN)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if by_day else "static")
         .partitionBy(PARTITION_COLUMN)
         .parquet(path))
    return read_stats_history(spark, path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` (an empty ``df`` empties it)."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_session_counts(counts: DataFrame, path: str) -> None:
    """Store the current session counts, removing every older snapshot."""
    replace_table(counts.select("time_millis", "bras", "dslam", "sessions"), path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Save a snapshot as text at the same path each time, replacing the last.

    Flat tables are written as CSV with a header; tables with nested
    columns (the event log) as JSON lines.  Names keep their blanks and quotes.
    """
    nested = any(f.dataType.typeName() in ("array", "struct", "map") for f in df.schema.fields)
    writer = df.write.mode("overwrite")
    if nested:
        writer.json(path)
    else:
        writer.options(**CSV_OPTIONS).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a flat snapshot written by :func:`write_snapshot`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_time_slices(sliced: DataFrame, path: str) -> None:
    """Write each slice's lines as text in its own ``slice=<n>`` folder.

    Lines without a time go to Spark's default partition folder, apart from
    the numbered slices; no line is dropped.
    """
    (sliced.select("line", "slice")
     .hint("rebalance", "slice")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("slice")
     .text(path))


def write_report_json(document: DataFrame, path: str) -> None:
    """Write a JSON document given as ordered parts (``text`` sorted rows).

    Part files are written in sort order, so concatenating ``part-*`` in
    name order (``cat path/part-*``) gives the document.
    """
    document.select("text").write.mode("overwrite").text(path)


def read_report_json(path: str) -> str:
    """Concatenate the part files of a document written by :func:`write_report_json`.

    For a local or mounted folder; on object storage, list and read the
    ``part-*`` objects in name order.
    """
    import glob
    import os
    texts = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as handle:
            texts.append(handle.read())
    return "".join(texts)


def _parent(path: str) -> str:
    stripped = path.rstrip("/")
    return stripped.rsplit("/", 1)[0] if "/" in stripped else "."
