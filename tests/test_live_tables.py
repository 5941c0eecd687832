"""Live and batch jobs share their tables; repeated batches change nothing.  All records are made up."""

import datetime
import os
from cdrscope.streaming import alarms, sessions

PORT = 5 << 12
DAY = datetime.datetime(2026, 5, 4)


def land(spark, folder, rows):
    """Records of (session, state, minute, slot); a null session is a heartbeat that closes buckets."""
    spark.createDataFrame(
        [(DAY + datetime.timedelta(minutes=minute), session, state, slot << 12, session and "10.0.0.1")
         for session, state, minute, slot in rows],
        "last_update timestamp, session_id string, state string, nas_port long, bras string",
    ).coalesce(1).write.mode("append").parquet(folder)


def test_alarms_are_raised_in_silence_and_closed_on_return(spark, scratch_dir):
    def closed(rows):
        return spark.createDataFrame([(minute * 60_000, "b", dslam, total) for minute, dslam, total in rows],
                                     "time_millis long, bras string, dslam string, total long")

    def now():
        return sorted((row["dslam"], row["time_millis"] // 60_000, row["previous_total"], row["back_millis"] and row["back_millis"] // 60_000)
                      for row in alarms.read_alarms(spark, scratch_dir).collect())

    assert now() == []
    busy, quiet = "b/1", "b/2"
    expected = [[], [(quiet, 4, 11, None)], [(quiet, 4, 11, None)], [(quiet, 4, 11, 8)], [(busy, 12, 40, None), (quiet, 4, 11, 8)]]
    steps = [[(2, busy, 50), (2, quiet, 11)], [(4, busy, 50)], [(6, busy, 50), (8, busy, 10)], [(10, busy, 40), (10, quiet, 1)], [(12, quiet, 9)]]
    for batch_id, (rows, alarms_on) in enumerate(zip(steps, expected)):
        for _ in range(2):  # a repeated batch, by a step that was started anew
            alarms.AlarmStep(scratch_dir)(closed(rows), batch_id)
            assert now() == alarms_on
