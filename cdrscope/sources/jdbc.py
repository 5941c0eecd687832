"""Result tables in a relational database over JDBC.

The statistics history and the session counts can live in a database that
report tools query directly.  Writes follow the same rules as the Parquet
tables of :mod:`cdrscope.sources.sinks`:

* statistics are merged by ``(time_millis, bras, dslam)`` with the stored
  rows (new rows win, retried copies collapse) and the table is rewritten
  with ``truncate``, so a rerun or a retried batch adds no duplicates;
* session counts replace the table's rows.

Before a table is rewritten from rows read from it, the rows are
materialised with ``checkpoint()``.  String columns are created as
``VARCHAR`` so that equality filters work on every database.  Reads can be
split on ``time_millis`` into parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrscope.session import checkpoint_root
from cdrscope.sources.sinks import STATS_COLUMNS, merge_stats

STATS_COLUMN_TYPES = "bras VARCHAR(64), dslam VARCHAR(128)"
COUNT_COLUMN_TYPES = "bras VARCHAR(64), dslam VARCHAR(128)"


def _options(url: str, table: str, driver: str | None) -> dict[str, str]:
    options = {"url": url, "dbtable": table}
    if driver:
        options["driver"] = driver
    return options


def read_result_table(spark: SparkSession, url: str, table: str, driver: str | None = None,
                      partition_column: str | None = None, lower_bound: int | None = None,
                      upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a result table; with a partition column, as parallel range queries."""
    reader = spark.read.format("jdbc").options(**_options(url, table, driver))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", int(lower_bound)).option("upperBound", int(upper_bound))
                  .option("numPartitions", int(num_partitions or 1)))
    return reader.load()


def _read_if_exists(spark: SparkSession, url: str, table: str, driver: str | None) -> DataFrame | None:
    try:
        stored = read_result_table(spark, url, table, driver)
        stored.schema  # resolves the table; fails when it does not exist
        return stored
    except Exception as exc:
        text = str(exc).lower()
        if "does not exist" in text or "not found" in text or "no such table" in text:
            return None
        raise


def upsert_stats_jdbc(spark: SparkSession, new_stats: DataFrame, url: str, table: str,
                      driver: str | None = None, fallback_checkpoint_parent: str | None = None) -> None:
    """Merge statistics into a database table by key and rewrite it."""
    checkpoint_root(spark, fallback_checkpoint_parent)
    stored = _read_if_exists(spark, url, table, driver)
    merged = merge_stats(new_stats, stored).select(*STATS_COLUMNS).checkpoint()
    (merged.write.format("jdbc").options(**_options(url, table, driver))
     .option("createTableColumnTypes", STATS_COLUMN_TYPES)
     .option("truncate", True)
     .mode("overwrite").save())


def replace_session_counts_jdbc(counts: DataFrame, url: str, table: str,
                                driver: str | None = None) -> None:
    """Replace the rows of the session-count table with the current counts."""
    (counts.select("time_millis", "bras", "dslam", "sessions")
     .write.format("jdbc").options(**_options(url, table, driver))
     .option("createTableColumnTypes", COUNT_COLUMN_TYPES)
     .option("truncate", True)
     .mode("overwrite").save())
