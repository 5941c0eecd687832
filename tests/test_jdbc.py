"""Result tables round-trip through an embedded (in-process) Derby database."""

import os

from cdrscope.plans import jobs
from cdrscope.sources import jdbc
from conftest import data_root

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stats_upsert_and_counts_in_derby(spark, scratch_dir):
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'results')};create=true"
    data_dir = os.path.join(data_root(), "sf0.001")
    stored = spark.read.parquet(os.path.join(data_dir, "stats_history.parquet"))
    jdbc.upsert_stats_jdbc(spark, stored, url, "STATS_HISTORY", DRIVER)
    keys = stored.select("time_millis", "bras", "dslam").distinct().count()
    assert jdbc.read_result_table(spark, url, "STATS_HISTORY", DRIVER).count() == keys

    fresh = jobs.cdr_stats(spark, data_dir)
    for _ in range(2):
        jdbc.upsert_stats_jdbc(spark, fresh, url, "STATS_HISTORY", DRIVER)
    expected = _sorted(jobs.stats_history_upsert(spark, data_dir))
    back = jdbc.read_result_table(spark, url, "STATS_HISTORY", DRIVER, partition_column="time_millis",
                                  lower_bound=0, upper_bound=2_000_000_000_000, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert _sorted(back.select(*[c.upper() for c in fresh.columns]).toDF(*fresh.columns)) == expected

    counts = jobs.session_monitor(spark, data_dir)
    jdbc.replace_session_counts_jdbc(counts, url, "SESSION_COUNTS", DRIVER)
    jdbc.replace_session_counts_jdbc(counts, url, "SESSION_COUNTS", DRIVER)
    got = jdbc.read_result_table(spark, url, "SESSION_COUNTS", DRIVER)
    assert _sorted(got) == _sorted(counts)
