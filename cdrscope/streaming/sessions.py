"""Live open-session counts.

Per ``session_id`` a state handler keeps the ordering key and element of
the session's deciding record (latest ``last_update``; at equal times a
state other than ``A`` wins, then the larger ``nas_port``, then the larger
``bras``).  When a batch brings a record that beats it, the handler emits
``-1`` for the element the session leaves (if it was open) and ``+1`` for
the element it is open on now.  A streaming sum of these deltas per element
is the open-session count; elements at zero are left out when the counts
are published.  The state holds one small row per session, is checkpointed
with the query, and never times out (a closed session must remember its
close, or a late start would reopen it).

With the RocksDB state store (used unless the session names another one)
sessions are handled in hash buckets, so Python runs once per bucket and batch,
get their records many to a row, and are stored many at a time; other state
stores fall back to one call per session.  Everything else is built-in aggregation.
"""

from __future__ import annotations

import itertools
import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cdrscope.functions import bucket_end_millis
from cdrscope.session import rocksdb_state, ship_package, uses_rocksdb
from cdrscope.streaming.batches import start_writer, state_buckets
from cdrscope.operators import topology
from cdrscope.sources import sinks

# The state handlers below are shipped to Python workers by value, so the
# workers do not need this package installed (some worker processes do not
# see files added with ``addPyFile``).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELTA_SCHEMA = "bras string, dslam string, delta int, seen long"
STATE_SCHEMA = ("ts long, not_start boolean, nas_port long, bras string, dslam string, "
                "is_open boolean")
_MIN_LONG = -(2 ** 63)
# Parts that the stored sessions of a hash bucket are divided into.
CHUNKS = 256
# What the handler of a hash bucket gets of each record, and how many records share a row at most.
RECORD_FIELDS = pa.schema([("session_id", pa.string()), ("ts", pa.int64()), ("not_start", pa.bool_()), ("nas_port", pa.int64()),
                           ("bras", pa.string()), ("dslam", pa.string()), ("is_open", pa.bool_()), ("chunk", pa.int32())])
RECORDS_PER_ROW = 100


def _order_key(ts, not_start, nas_port, bras):
    return (int(ts), bool(not_start), _MIN_LONG if pd.isna(nas_port) else int(nas_port),
            "" if bras is None or (isinstance(bras, float) and pd.isna(bras)) else str(bras))


def session_deltas(session_id: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
    """State handler: the open/close changes a batch causes for one session."""
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(zip(pdf["ts"], pdf["not_start"], pdf["nas_port"], pdf["bras"]))
        ordered = [_order_key(*k) for k in keys]
        i = max(range(len(ordered)), key=ordered.__getitem__)
        candidate = (ordered[i], pdf["bras"].iloc[i], pdf["dslam"].iloc[i], bool(pdf["is_open"].iloc[i]))
        if best is None or candidate[0] > best[0]:
            best = candidate
    if best is None:
        return
    old = state.get if state.exists else None
    if old is not None:
        old_key = _order_key(old[0], old[1], old[2], old[3])
        if best[0] <= old_key:
            return
    rows = []
    if old is not None and old[5]:
        rows.append((old[3], old[4], -1))
    if best[3]:
        rows.append((best[1], best[2], 1))
    key, bras, dslam, is_open = best
    state.update((key[0], key[1], None if key[2] == _MIN_LONG else key[2], bras, dslam, is_open))
    yield _delta_frame([(*row, key[0]) for row in rows or [(bras, dslam, 0)]])


class SessionBucketProcessor(StatefulProcessor):
    """State handler for a bucket of sessions, stored in ``CHUNKS`` map entries.

    Each call receives the batch's records of one hash bucket of session
    ids; it keeps only each session's best record of the batch (vectorised
    in pandas), compares it with the session's stored deciding record and
    emits the deltas.  Each map entry is a JSON object with the sessions of one
    chunk: a call to the state store costs far more than a session, so a large
    batch needs few calls, and a small one touches a small part of the state.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.chunks = handle.getMapState("session_chunks", "chunk int", "sessions string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # Reduced one by one, so a bucket's records of a batch are never held together.
        frames = [self._latest(pdf) for pdf in rows if not pdf.empty]
        if not frames:
            return
        best = self._latest(pd.concat(frames, ignore_index=True)).sort_values("chunk", kind="stable")
        rows = zip(*(best[name].tolist() for name in (
            "chunk", "session_id", "ts", "not_start", "_port", "_bras", "bras", "dslam", "is_open")))
        out = []
        for chunk, sessions in itertools.groupby(rows, key=lambda row: row[0]):
            stored = self.chunks.getValue((chunk,))
            known = json.loads(stored[0]) if stored else {}
            for _, session, *record in sessions:
                # The first four values decide, then come the place and whether the session is open there.
                old = known.get(session)
                if old is not None:
                    if record[:4] <= old[:4]:
                        continue
                    if old[6]:
                        out.append((old[4], old[5], -1, record[0]))
                out.append((*record[4:6], int(record[6]), record[0]))
                known[session] = record
            self.chunks.updateValue((chunk,), (json.dumps(known),))
        if out:
            yield _delta_frame(out)

    @staticmethod
    def _latest(pdf: pd.DataFrame) -> pd.DataFrame:
        """Each session's deciding record."""
        pdf = pdf.assign(_port=pdf["nas_port"].fillna(_MIN_LONG).astype("int64"), _bras=pdf["bras"].fillna(""))
        return (pdf.sort_values(["session_id", "ts", "not_start", "_port", "_bras"], kind="stable")
                .drop_duplicates("session_id", keep="last"))

    def close(self) -> None:
        pass


class PackedBucketProcessor(SessionBucketProcessor):
    """:class:`SessionBucketProcessor` for the rows of :func:`pack_records`."""

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        return super().handleInputRows(key, self._records(rows), timerValues)

    @staticmethod
    def _records(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A hundred rows at a time, so a bucket's records of a batch are never held together.
        for pdf in rows:
            for packed in itertools.batched(pdf["records"], 100):
                batches = [pa.ipc.read_record_batch(pa.py_buffer(part), RECORD_FIELDS) for part in packed]
                yield pa.Table.from_batches(batches).to_pandas()


def pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(bucket, records)`` with up to ``RECORDS_PER_ROW`` records of a hash bucket each.

    Handing a row to a state handler costs several times what the handler does with a record.
    """
    for batch in batches:
        order = np.argsort(batch.column("bucket").to_numpy(), kind="stable")
        buckets = batch.column("bucket").to_numpy()[order]
        records = pa.RecordBatch.from_arrays(
            [batch.column(field.name).cast(field.type) for field in RECORD_FIELDS], schema=RECORD_FIELDS).take(pa.array(order))
        starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
        parts = [(first, min(first + RECORDS_PER_ROW, end)) for start, end in itertools.pairwise([*starts, len(buckets)])
                 for first in range(start, end, RECORDS_PER_ROW)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([buckets[first] for first, _ in parts], pa.int64()),
             pa.array([records.slice(first, end - first).serialize().to_pybytes() for first, end in parts], pa.binary())],
            names=["bucket", "records"])


def _delta_frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["bras", "dslam", "delta", "seen"])
    out["delta"] = out["delta"].astype("int32")
    return out


def session_changes(records: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per-element ``+1``/``-1`` deltas of open sessions, from a record stream.

    ``seen`` is the time of the record that caused a change, in microseconds; a
    record that changes nothing but is its session's latest gives a delta of 0.

    With the RocksDB state store, sessions are grouped into hash buckets
    (``buckets``, by default four per shuffle partition) handled by
    :class:`PackedBucketProcessor`, so Python runs once per bucket and
    batch.  Otherwise :func:`session_deltas` runs once per session.
    """
    enriched = topology.topology_enrich(records.filter(F.col("session_id").isNotNull()))
    keyed = enriched.select(
        "session_id",
        F.unix_micros("last_update").alias("ts"),
        F.coalesce(F.col("state") != F.lit("A"), F.lit(True)).alias("not_start"),
        "nas_port", "bras", "dslam",
        F.coalesce(F.col("state") == F.lit("A"), F.lit(False)).alias("is_open"))
    spark = records.sparkSession
    if uses_rocksdb(spark):
        if buckets is None:
            buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = keyed.withColumn("bucket", F.pmod(F.xxhash64("session_id"), F.lit(int(buckets))))
        bucketed = bucketed.withColumn("chunk", F.pmod(F.xxhash64("session_id", F.lit(0)), F.lit(CHUNKS)).cast("int"))
        return bucketed.mapInArrow(pack_records, "bucket long, records binary").groupBy("bucket").transformWithStateInPandas(
            PackedBucketProcessor(), DELTA_SCHEMA, "append", "None")
    return keyed.groupBy("session_id").applyInPandasWithState(
        session_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_session_counts(records: DataFrame, by: tuple[str, ...] = ("bras", "dslam"),
                          buckets: int | None = None) -> DataFrame:
    """Running open-session counts per element, with the time of its latest record ``seen`` (complete mode)."""
    return (session_changes(records, buckets).groupBy(*by)
            .agg(F.sum("delta").cast("bigint").alias("sessions"), F.max("seen").alias("seen")))


class PublishCounts:
    """``foreachBatch`` step: replace the stored counts with the current non-zero ones.

    ``time_millis`` is the end of the bucket that holds the latest record, as in the batch job.
    """

    def __init__(self, out_path: str, bucket_seconds: int = 120, echo: bool = False):
        self.out_path = out_path
        self.bucket_seconds = bucket_seconds
        self.echo = echo

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        # One row per element, so one partition can hold the window.
        latest = F.timestamp_micros(F.max("seen").over(Window.partitionBy()))
        places = [name for name in counts.columns if name not in ("sessions", "seen")]
        current = counts.select(bucket_end_millis(latest, self.bucket_seconds).alias("time_millis"), *places,
                                "sessions").filter(F.col("sessions") > 0)
        sinks.replace_table(current, self.out_path)
        if self.echo:
            print(f"open sessions after batch {batch_id}")
            for row in counts.sparkSession.read.parquet(self.out_path).select(*places, "sessions").orderBy(*places).toLocalIterator():
                print(*row)


def start_session_counts(records: DataFrame, out_path: str, checkpoint: str,
                         by: tuple[str, ...] = ("bras", "dslam"), echo: bool = False,
                         available_now: bool = True, processing_seconds: int | None = None,
                         bucket_seconds: int = 120) -> StreamingQuery:
    """Keep ``out_path`` replaced with the live counts after every batch."""
    ship_package(records.sparkSession)
    buckets = state_buckets(records.sparkSession, checkpoint)
    writer = (stream_session_counts(records, by, buckets).writeStream.outputMode("complete")
              .foreachBatch(PublishCounts(out_path, bucket_seconds, echo))
              .option("checkpointLocation", checkpoint))
    with rocksdb_state(records.sparkSession):
        return start_writer(writer, available_now, processing_seconds)


def read_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path)
