"""Open subscriber sessions.

A session's latest record decides whether it is open: it is open when that
record's state is exactly ``A``.  "Latest" is by ``last_update``; at equal
times a record whose state is not ``A`` wins (a same-second start and stop
is closed), then the larger ``nas_port``, then the larger ``bras``.  With
``by_arrival=True`` the 120-second arrival bucket comes first, which is how
a live system that trusts arrival order decides (a late start can then
reopen a closed session).

The deciding record is found with ``max`` over a struct whose leading
fields are the ordering key.  That is an ordinary aggregate with map-side
partial combining, so a session key with very many records never lands
whole in one task (unlike a ``row_number`` window, which would shuffle
every record of the key to one partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import bucket_end_millis, strip_control

ELEMENT = ["bras", "dslam"]
# Columns of the deciding record that the session outputs carry.
SESSION_PAYLOAD = ["state", "phone", "user_ip", "last_server", "slot", "dslam"]
OPEN_SESSION_COLUMNS = ["session_id", "phone", "user_ip", "bras", "dslam", "last_server"]


def _order_fields(by_arrival: bool, arrival_bucket_seconds: int) -> list:
    fields = []
    if by_arrival:
        fields.append(bucket_end_millis("arrived_at", arrival_bucket_seconds).alias("arrival_bucket"))
    fields += [F.col("last_update"),
               (F.col("state") != F.lit("A")).alias("not_start"),
               F.col("nas_port"), F.col("bras")]
    return fields


def deciding_records(records: DataFrame, by_arrival: bool = False,
                     arrival_bucket_seconds: int = 120) -> DataFrame:
    """One row per ``session_id``: its deciding record and whether it is open.

    ``records`` must be enriched with ``slot`` and ``dslam``.
    """
    key = F.struct(*_order_fields(by_arrival, arrival_bucket_seconds),
                   *[F.col(c) for c in SESSION_PAYLOAD])
    latest = records.groupBy("session_id").agg(F.max(key).alias("r"))
    return latest.select(
        "session_id",
        F.col("r.last_update").alias("last_update"),
        F.col("r.state").alias("state"),
        F.col("r.phone").alias("phone"),
        F.col("r.user_ip").alias("user_ip"),
        F.col("r.bras").alias("bras"),
        F.col("r.dslam").alias("dslam"),
        F.col("r.last_server").alias("last_server"),
        F.coalesce(F.col("r.state") == F.lit("A"), F.lit(False)).alias("is_open"))


def active_sessions(records: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Every session still open at the end of the records."""
    return (deciding_records(records, by_arrival)
            .filter("is_open")
            .select(*OPEN_SESSION_COLUMNS))


def sessions_per_element(open_sessions: DataFrame, by: tuple[str, ...] = ("bras", "dslam")) -> DataFrame:
    """Count open sessions per element (or per any grouping of their columns).

    Elements without open sessions have no row.
    """
    return open_sessions.groupBy(*by).agg(F.count(F.lit(1)).alias("sessions"))


def session_monitor(records: DataFrame, bucket_seconds: int = 120,
                    by_arrival: bool = False, stale: DataFrame | None = None) -> DataFrame:
    """Open sessions per element at the end of the data, without those in ``stale`` (session_id).

    ``time_millis`` is the end of the bucket holding the latest
    ``last_update`` of the input.  No record is later than its session's
    deciding record, so that time comes from the deciding records already
    computed: per element the latest deciding time, then the maximum over
    elements in a window whose single partition holds one row per element.
    """
    decided = deciding_records(records, by_arrival)
    if stale is not None:
        marked = stale.select("session_id", F.lit(True).alias("is_stale"))
        decided = (decided.join(marked, "session_id", "left")
                   .withColumn("is_open", F.col("is_open") & F.col("is_stale").isNull()))
    per_element = decided.groupBy(*ELEMENT).agg(
        F.count_if("is_open").alias("sessions"),
        F.max("last_update").alias("latest"))
    if by_arrival:
        # In arrival order the deciding record need not be a session's latest.
        as_of = records.agg(F.max(bucket_end_millis("last_update", bucket_seconds))).scalar()
    else:
        as_of = bucket_end_millis(F.max("latest").over(Window.partitionBy()), bucket_seconds)
    return (per_element.select(as_of.alias("time_millis"), "bras", "dslam", "sessions")
            .filter(F.col("sessions") > 0))


def session_ledger(records: DataFrame) -> DataFrame:
    """One row per session: subscriber, place, times, traffic and how it ended.

    The deciding record gives the place and whether the session is open; the
    rest are extremes over all of its records.  One aggregation does it all,
    so a session with very many records is combined before the shuffle.
    """
    deciding = F.struct(*_order_fields(False, 0), F.col("state"), F.col("dslam"))
    cause = F.nullif(strip_control("termination_cause"), F.lit(""))
    merged = records.groupBy("session_id").agg(
        F.max(deciding).alias("r"), F.max("phone").alias("phone"), F.min("start_time").alias("start_time"),
        *[F.max(c).cast("bigint").alias(c) for c in ("duration", "bytes_down", "bytes_up")],
        F.max(cause).alias("cause"), F.count("*").alias("records"))
    is_open = F.col("r.state") == "A"
    return merged.select(
        "session_id", "phone", "r.bras", "r.dslam", "start_time", "r.last_update", is_open.alias("is_open"),
        "duration", "bytes_down", "bytes_up",
        F.when(is_open, "none").otherwise(F.coalesce("cause", F.lit("none"))).alias("termination_cause"),
        "records")


def session_count_history(records: DataFrame, bucket_seconds: int = 120,
                          by: tuple[str, ...] = ("bras", "dslam")) -> DataFrame:
    """Open sessions per element, or per other columns ``by``, at the end of every bucket.

    Plan: (1) reduce records to the deciding record per session and bucket
    (partial aggregation); (2) per session, ``lag`` over its buckets turns
    each change of deciding record into a -1 for the element it leaves and a
    +1 for the element it opens on; (3) deltas are summed per element and
    bucket and turned into counts by a running sum per element; (4) counts
    are carried through quiet buckets by expanding each count over the
    buckets until the element's next change, never past the last bucket.
    Rows with zero sessions are omitted.
    """
    step = bucket_seconds * 1000
    bucketed = records.withColumn("time_millis", bucket_end_millis("last_update", bucket_seconds))
    key = F.struct(F.col("last_update"), (F.col("state") != F.lit("A")).alias("not_start"),
                   F.col("nas_port"), F.col("bras"), *[F.col(c) for c in by if c != "bras"], F.col("state"))
    per_bucket = (bucketed.groupBy("session_id", "time_millis")
                  .agg(F.max(key).alias("r"))
                  .select("session_id", "time_millis",
                          *[F.col(f"r.{c}").alias(c) for c in by],
                          F.coalesce(F.col("r.state") == "A", F.lit(False)).alias("is_open")))
    return counts_over_time(count_changes(per_bucket, by), bucketed.agg(F.max("time_millis")).scalar(), step, by)


def count_changes(per_bucket: DataFrame, by: tuple[str, ...] = ("bras", "dslam")) -> DataFrame:
    """Changes of the open-session counts (time_millis, ``by``, delta).

    ``per_bucket`` has each session's deciding record in every bucket with records
    of it: session_id, time_millis, ``by``, is_open.
    """
    by_session = Window.partitionBy("session_id").orderBy("time_millis")
    with_prev = per_bucket.select(
        "time_millis", *by, "is_open",
        *[F.lag(c).over(by_session).alias(f"prev_{c}") for c in by],
        F.coalesce(F.lag("is_open").over(by_session), F.lit(False)).alias("prev_open"))
    same_place = F.struct(*by).eqNullSafe(F.struct(*[F.col(f"prev_{c}").alias(c) for c in by]))
    changes = with_prev.filter((F.col("is_open") != F.col("prev_open")) | (F.col("is_open") & ~same_place))
    plus = changes.filter("is_open").select("time_millis", *by, F.lit(1).alias("delta"))
    minus = changes.filter("prev_open").select(
        "time_millis", *[F.col(f"prev_{c}").alias(c) for c in by], F.lit(-1).alias("delta"))
    return (plus.unionByName(minus)
            .groupBy("time_millis", *by)
            .agg(F.sum("delta").alias("delta"))
            .filter(F.col("delta") != 0))


def counts_over_time(deltas: DataFrame, last: Column, step: int, by: tuple[str, ...] = ("bras", "dslam")) -> DataFrame:
    """Counts at every bucket end from their changes (time_millis, ``by``, delta), one per bucket and place.

    Each count is carried until the place's next change, or to the bucket end
    ``last``; buckets are ``step`` milliseconds long.  Zero counts have no row.
    """
    by_place = Window.partitionBy(*by).orderBy("time_millis")
    counts = deltas.select(
        *by, "time_millis",
        F.sum("delta").over(by_place.rowsBetween(Window.unboundedPreceding, 0)).alias("sessions"),
        F.lead("time_millis").over(by_place).alias("_next"))
    return (counts
            .filter(F.col("sessions") > 0)
            .select(F.explode(F.sequence(
                        F.col("time_millis"),
                        F.coalesce(F.col("_next") - F.lit(step), last),
                        F.lit(step).cast("bigint"))).alias("time_millis"),
                    *by, F.col("sessions").cast("bigint").alias("sessions")))
