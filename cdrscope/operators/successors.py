"""What subscribers do after a session: sessions that were replaced, and times to reconnect.

Both need the next session of the same subscriber.  Sessions are first reduced to
one row each; a subscriber's sessions are then looked through day by day, and a
summary with one row per day leads from each day to the next session of later
days.  So a phone number that very many sessions share is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import strip_control

LOST_CARRIER = "Lost-Carrier"
DAY_MICROS = 86_400_000_000


def session_ends(records: DataFrame) -> DataFrame:
    """One row per session of enriched ``records``: its last record, phone and start.

    The latest ``last_update`` decides; at equal times a record other than a start
    wins, then the larger ``nas_port``, ``bras``, state and cause.  The phone is the greatest
    one of all records, the start the earliest.
    """
    last = F.struct("last_update", (F.col("state") != "A").alias("not_start"), "nas_port", "bras", "state",
                    "termination_cause", "dslam")
    return (records.groupBy("session_id")
            .agg(F.max(last).alias("last"), F.max("phone").alias("phone"), F.min("start_time").alias("start_time"))
            .select("session_id", "phone", "start_time", "last.last_update", "last.bras", "last.dslam", "last.state",
                    "last.termination_cause"))


def next_starts(sessions: DataFrame, wanted: Column, at_once: bool) -> DataFrame:
    """The ``wanted`` sessions with next_start: when another session of the same phone started after them.

    ``sessions`` comes from :func:`session_ends`.  ``at_once`` says whether a start at
    the very end of a session counts.  Sessions without a phone have no next start.
    """
    carried = F.struct("bras", "dslam")
    sides = sessions.where("phone is not null").select("phone", "session_id", F.explode(F.array(
        F.struct(F.col("start_time").alias("time"), F.lit(True).alias("starts"), F.lit(None).cast("struct<bras:string,dslam:string>").alias("element")),
        F.struct(F.when(wanted, F.col("last_update")).alias("time"), F.lit(False).alias("starts"), carried.alias("element")))).alias("side"))
    events = (sides.select("phone", "session_id", "side.*").where("time is not null")
              .withColumn("day", F.floor(F.unix_micros("time") / DAY_MICROS)))
    # From the latest to the earliest event, so that the last start seen is the next one in time.
    same_time = F.col("starts").desc() if at_once else F.col("starts").asc()
    within = (Window.partitionBy("phone", "day").orderBy(F.col("time").desc(), same_time, F.col("session_id").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    following = events.withColumn("following", F.last(F.when(F.col("starts"), F.col("time")), ignorenulls=True).over(within))
    start = F.when(F.col("starts"), F.struct("time", "session_id", "following"))
    seen = following.withColumn("near", F.last(start, ignorenulls=True).over(within))

    days = following.where("starts").groupBy("phone", "day").agg(F.min(start).alias("first"))
    ended = seen.where("not starts")
    known = days.unionByName(ended.select("phone", "day").distinct(), allowMissingColumns=True).groupBy("phone", "day").agg(
        F.max("first").alias("first"))
    later = (Window.partitionBy("phone").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1))
    filled = F.when(F.col("first").isNotNull(), F.struct(
        F.col("first.time").alias("time"), F.col("first.session_id").alias("session_id"),
        F.coalesce("first.following", "next_day").alias("following")))
    days = (known.withColumn("next_day", F.last("first.time", ignorenulls=True).over(later))
            .withColumn("far", F.last(filled, ignorenulls=True).over(later)).select("phone", "day", "far"))

    def another(found: str) -> Column:
        """A session whose own start was found takes the one that follows it."""
        return F.when(F.col(f"{found}.session_id") != F.col("session_id"), F.col(f"{found}.time")).otherwise(
            F.col(f"{found}.following"))

    found = ended.join(days, ["phone", "day"]).select(
        "session_id", "phone", "element.*", F.col("time").alias("last_update"),
        F.coalesce(another("near"), another("far")).alias("next_start"))
    return found.unionByName(
        sessions.where(F.col("phone").isNull() & wanted)
        .select("session_id", "phone", "bras", "dslam", "last_update", F.lit(None).cast("timestamp").alias("next_start")))


def stale_sessions(records: DataFrame) -> DataFrame:
    """Open sessions whose subscriber has started another since, so their stop was probably lost."""
    found = next_starts(session_ends(records), F.col("state") == "A", at_once=False)
    return found.where("next_start is not null").select(
        "session_id", "phone", "bras", "dslam", "last_update", F.col("next_start").alias("replaced_at"))


def reconnect_times(records: DataFrame) -> DataFrame:
    """Per element: sessions that lost their carrier, and how long their subscribers took to reconnect.

    ``median_seconds`` and ``longest_seconds`` are over those that did; null if none did.
    """
    lost = (F.col("state") == "C") & F.coalesce(strip_control("termination_cause") == LOST_CARRIER, F.lit(False))
    wait = (F.unix_micros("next_start") - F.unix_micros("last_update")) / 1e6
    return (next_starts(session_ends(records), lost, at_once=True).withColumn("wait", wait)
            .groupBy("bras", "dslam").agg(
                F.count("*").alias("losses"), F.count("wait").alias("reconnected"),
                F.median("wait").alias("median_seconds"), F.max("wait").alias("longest_seconds")))
