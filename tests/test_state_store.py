"""Live jobs in sessions with other settings for the state store, on made-up records."""

import datetime
import os

import pandas as pd
import pyarrow as pa
import pytest

from cdrscope.session import STATE_STORE
from cdrscope.streaming import  sessions

HDFS = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DAY = datetime.datetime(2026, 5, 4)


@pytest.fixture(params=[None, HDFS])
def named_store(spark, request):
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, request.param) if request.param else spark.conf.unset(STATE_STORE)
    yield request.param
    spark.conf.set(STATE_STORE, before)


def test_many_sessions_need_few_calls_to_the_store():
    class Chunks(dict):
        calls = 0

        def getValue(self, key):
            self.calls += 1
            return self.get(key)

        def updateValue(self, key, value):
            self.calls += 1
            self[key] = value

    handler = sessions.SessionBucketProcessor()
    handler.chunks = Chunks()
    count = 5000

    def changes(time, dslam, is_open):
        rows = pd.DataFrame({"session_id": [f"s{n}" for n in range(count)], "ts": time, "not_start": not is_open, "nas_port": 1,
                             "bras": "10.0.0.1", "dslam": dslam, "is_open": is_open, "chunk": [n % sessions.CHUNKS for n in range(count)]})
        out = pd.concat([pd.DataFrame({"dslam": [], "delta": []}), *handler.handleInputRows((0,), iter([rows]), None)])
        return out.groupby("dslam")["delta"].sum().to_dict()

    assert changes(2, "x", True) == {"x": count}
    assert changes(1, "y", True) == {}
    assert changes(3, "y", True) == {"x": -count, "y": count}
    assert changes(4, "y", False) == {"y": -count}
    assert handler.chunks.calls <= 2 * 4 * sessions.CHUNKS


def test_many_records_reach_the_handler_in_few_rows():
    count = 10_000
    records = pd.DataFrame({"session_id": [f"s{n}" for n in range(count)], "ts": range(count), "not_start": [n % 3 == 0 for n in range(count)],
                            "nas_port": pd.array([n % 5 or None for n in range(count)], "Int64"), "bras": [None if n % 7 == 0 else "10.0.0.1" for n in range(count)],
                            "dslam": "x", "is_open": [n % 3 != 0 for n in range(count)], "chunk": 1, "bucket": [n * n % 24 for n in range(count)]})
    batch = pa.RecordBatch.from_pandas(records, preserve_index=False)
    rows = pd.concat(packed.to_pandas() for packed in sessions.pack_records(iter([batch, batch.slice(0, 0)])))
    assert len(rows) <= count / sessions.RECORDS_PER_ROW + 24
    for bucket, packed in rows.groupby("bucket"):
        found = pd.concat(sessions.PackedBucketProcessor._records(iter([packed])))
        expected = records[records["bucket"] == bucket].drop(columns="bucket")
        assert pa.Table.from_pandas(found, sessions.RECORD_FIELDS, False) == pa.Table.from_pandas(expected, sessions.RECORD_FIELDS, False)
