"""Input tables of the operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdrscope.session import ship_package
from cdrscope.sources import tables

# Rows that a Python worker gets at a time.  Texts are long, so there are fewer than Spark's default.
BATCH_ROWS = "1000"


def prepare(spark: SparkSession) -> None:
    """Put this package on the workers and keep the batches they get small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``tables_dir``, with workers prepared for it."""
    prepare(spark)
    return tables.read(spark, tables_dir, name)
