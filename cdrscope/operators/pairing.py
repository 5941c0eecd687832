"""Turning a subscriber event log into accounting records.

Per subscriber, events ordered by ``(ts, event_id)`` alternately open and
close a session: rows 1, 3, 5 ... open one, rows 2, 4 ... close the
previous one and carry its start time and the elapsed seconds.

Plan: a plain ``row_number`` per subscriber would send a very active
subscriber's whole history to one task.  Instead each subscriber's events
are split into parts of ``split_seconds``; rows are numbered and linked to
their predecessor inside a part, and a small per-part summary (row count
and last row) gives each part its offset and the row just before it.
Every window then holds at most one subscriber-part, and the summary has
one row per subscriber and active part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import div_toward_zero

RECORD_COLUMNS = ["last_update", "start_time", "session_id", "state", "phone", "login",
                  "nas_port", "bras", "bytes_down", "bytes_up", "duration", "user_ip",
                  "last_server", "termination_cause"]

# Shape of the generated records: realm of the login, port base, address
# prefixes and server names, and the subscriber-number rules that place a
# subscriber on a line type, slot, BRAS and server.
LOGIN_REALM = "@example"
PORT_BASE = 2147483648
ATM_EVERY = 7
SLOT_MODULUS = 50
PORT_LOW_MODULUS = 4096
BRAS_PREFIX = "10.0.0."
BRAS_COUNT = 3
USER_IP_PREFIX = "172.16."
SERVER_PREFIX = "server"
SERVER_COUNT = 6


def pair_sessions(events: DataFrame, split_seconds: int = 3600) -> DataFrame:
    """Accounting records from ``events(event_id, ts, user_id, event_type, value)``."""
    src = (events
           .filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
           .select("user_id", "event_id", "event_type", "value",
                   F.col("ts").cast("timestamp").alias("ts")))
    src = src.withColumn("last_update", F.date_trunc("second", F.col("ts")))
    split_us = F.lit(int(split_seconds) * 1_000_000)
    us = F.unix_micros("ts")
    src = src.withColumn("part", ((us - F.pmod(us, split_us)) / split_us).cast("bigint"))

    order = ["ts", "event_id"]
    in_part = Window.partitionBy("user_id", "part").orderBy(*order)
    local = src.select(
        "*",
        F.row_number().over(in_part).alias("local_rn"),
        F.lag("last_update").over(in_part).alias("local_prev_time"),
        F.lag("event_id").over(in_part).alias("local_prev_id"))

    summary = (src.groupBy("user_id", "part")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.max(F.struct("ts", "event_id", "last_update")).alias("last")))
    by_part = Window.partitionBy("user_id").orderBy("part")
    offsets = summary.select(
        "user_id", "part",
        F.coalesce(F.sum("rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
        F.lag("last").over(by_part).alias("before"))

    rows = local.join(offsets, ["user_id", "part"], "inner")
    rn = F.col("offset") + F.col("local_rn")
    prev_time = F.when(F.col("local_rn") > 1, F.col("local_prev_time")).otherwise(F.col("before.last_update"))
    prev_id = F.when(F.col("local_rn") > 1, F.col("local_prev_id")).otherwise(F.col("before.event_id"))
    is_open = (rn % 2) == 1

    uid = F.col("user_id")
    atm = (uid % ATM_EVERY) == 0
    slot = F.floor(F.sqrt((uid % SLOT_MODULUS).cast("double"))).cast("bigint")
    phone = uid.cast("string")
    open_id = F.concat(F.when(atm, F.lit("atm-")).otherwise(F.lit("eth-")), F.col("event_id").cast("string"))
    prev_session = F.concat(F.when(atm, F.lit("atm-")).otherwise(F.lit("eth-")), prev_id.cast("string"))
    return rows.select(
        F.col("last_update"),
        F.when(is_open, F.col("last_update")).otherwise(prev_time).alias("start_time"),
        F.when(is_open, open_id).otherwise(prev_session).alias("session_id"),
        F.when(is_open, F.lit("A")).otherwise(F.lit("C")).alias("state"),
        phone.alias("phone"),
        F.concat(phone, F.lit(LOGIN_REALM)).alias("login"),
        (F.lit(PORT_BASE) + slot * F.when(atm, F.lit(65536)).otherwise(F.lit(4096))
         + uid % PORT_LOW_MODULUS).cast("bigint").alias("nas_port"),
        F.concat(F.lit(BRAS_PREFIX), (uid % BRAS_COUNT).cast("string")).alias("bras"),
        F.when(is_open, F.lit(0)).otherwise(F.round(F.col("value") * 100)).cast("bigint").alias("bytes_down"),
        F.when(is_open, F.lit(0)).otherwise(F.col("event_id") % 1000).cast("bigint").alias("bytes_up"),
        F.when(is_open, F.lit(0))
        .otherwise(F.unix_seconds("last_update") - F.unix_seconds(prev_time)).cast("bigint").alias("duration"),
        F.concat(F.lit(USER_IP_PREFIX), div_toward_zero(uid, 256).cast("string"), F.lit("."),
                 (uid % 256).cast("string")).alias("user_ip"),
        F.concat(F.lit(SERVER_PREFIX), (uid % SERVER_COUNT).cast("string")).alias("last_server"),
        F.when(is_open, F.lit("none")).otherwise(F.col("event_type")).alias("termination_cause"))
