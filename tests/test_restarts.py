"""Live state across cluster changes, whole files, valid documents and given result tables."""

import datetime
import json
import os

from cdrscope.operators import reports
from cdrscope.sources import lines, sinks, tables
from cdrscope.streaming import sessions

PORT = 5 << 12


def land(spark, folder, rows):
    """Made-up records: (session, state, minute)."""
    day = datetime.datetime(2026, 5, 4)
    spark.createDataFrame(
        [(day + datetime.timedelta(minutes=minute), session, state, PORT, "10.0.0.1") for session, state, minute in rows],
        "last_update timestamp, session_id string, state string, nas_port long, bras string",
    ).coalesce(1).write.mode("append").parquet(folder)


def test_blank_lines_at_the_end_of_a_file_count(spark, scratch_dir):
    for name, text in (("a", "x\n\n"), ("b", "x\r\n\r\n"), ("c", "x")):
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write(text)
    found = lines.cdr_scan(spark, scratch_dir).groupBy("file_name").count().collect()
    assert sorted((row["file_name"][-1], row["count"]) for row in found) == [("a", 2), ("b", 2), ("c", 1)]


def test_documents_with_repeated_entries_are_valid_json(spark):
    counts = spark.createDataFrame(
        [(5, "10.0.0.1", f"10.0.0.1/{slot}", slot) for slot in (1, 1, 2, 3, 3)],
        "time_millis long, bras string, dslam string, sessions long")
    text = "".join(row["text"] for row in reports.sessions_document(counts).collect())
    assert len(json.loads(text)["sessionsPerDslam"]) == 5


def test_the_given_history_can_be_repaired_and_merged(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    given = tables.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "stats_history")
    given.write.parquet(path)
    keys = given.select(*sinks.STATS_KEY).distinct().count()
    assert sinks.dedup_stats_history(spark, path).count() == keys
    again = os.path.join(scratch_dir, "again")
    given.write.parquet(again)
    sinks.upsert_stats(spark, given.limit(3), again)
    assert sinks.read_stats_history(spark, again).count() == keys


def test_a_new_archive_leaves_no_old_slices(spark, scratch_dir):
    path = os.path.join(scratch_dir, "slices")
    for number in (1, 2):
        sinks.write_time_slices(spark.createDataFrame([("x", number)], "line string, slice long"), path)
    assert [row["slice"] for row in spark.read.text(path).select("slice").collect()] == [2]
