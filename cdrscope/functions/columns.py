"""Column expressions shared by the batch and streaming operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and push down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts in which record files write times; both are read as UTC.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss")

# The port field keeps the slot in its low 24 bits.
PORT_MASK = 16777215
# Ethernet ports keep the slot in bits 12-23, ATM ports in bits 16-23.
ETH_SLOT_SHIFT = 12
ATM_SLOT_SHIFT = 16
# Marker in a session id that selects the ATM port layout (case-sensitive).
ATM_MARKER = "atm"

# Characters with codes 0-32 are stripped from both ends of every field.
EDGE_CHARACTERS = "".join(chr(code) for code in range(33))
_INTEGER = r"^[+-]?[0-9]+$"

MILLIS = 1000
MICROS = 1000000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: str | Column) -> Column:
    """Remove characters with codes 0-32 from both ends of a string."""
    return F.btrim(col_of(c), F.lit(EDGE_CHARACTERS))


def parse_long(c: str | Column) -> Column:
    """A base-10 integer, or null for anything else (empty text included)."""
    c = col_of(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_time(c: str | Column) -> Column:
    """A timestamp in either record layout, or null when neither matches.

    The session time zone must be UTC (see :func:`cdrscope.session.use_utc`).
    """
    c = col_of(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIME_FORMATS])


def slot_of(nas_port: str | Column = "nas_port", session_id: str | Column = "session_id") -> Column:
    """Slot number decoded from the port bit field.

    Bits above bit 23 never matter; ATM lines (session id containing the
    lower-case marker) keep the slot in bits 16-23, others in bits 12-23.
    """
    low = col_of(nas_port).bitwiseAND(F.lit(PORT_MASK))
    atm = F.coalesce(col_of(session_id).contains(ATM_MARKER), F.lit(False))
    return F.when(atm, F.shiftright(low, ATM_SLOT_SHIFT)).otherwise(F.shiftright(low, ETH_SLOT_SHIFT))


def dslam_of(bras: str | Column = "bras", slot: str | Column = "slot") -> Column:
    """DSLAM name: ``<bras>/<slot>``."""
    return F.concat(col_of(bras), F.lit("/"), col_of(slot).cast("string"))


def bucket_end_millis(ts: str | Column, bucket_seconds: int) -> Column:
    """End of the epoch-aligned, half-open bucket holding ``ts``, in epoch ms.

    Exact integer arithmetic on microseconds; ``pmod`` keeps times before
    the epoch in the right bucket.
    """
    us = F.unix_micros(col_of(ts))
    width = F.lit(int(bucket_seconds) * MICROS)
    return F.floor((us - F.pmod(us, width) + width) / F.lit(MILLIS)).cast("bigint")


def age_seconds(as_of_millis: Column, time_millis: str | Column = "time_millis") -> Column:
    """Whole seconds from ``time_millis`` to ``as_of_millis``, truncated toward zero."""
    return div_toward_zero(as_of_millis - col_of(time_millis), MILLIS)


def div_toward_zero(numerator: Column, divisor: int) -> Column:
    """Integer division that truncates toward zero (SQL ``div``)."""
    # ``%`` keeps the dividend's sign, so the difference is an exact multiple.
    return ((numerator - numerator % F.lit(divisor)) / F.lit(divisor)).cast("bigint")


def ratio_or(numerator: str | Column, denominator: str | Column, enough: Column,
             default: float) -> Column:
    """``numerator / denominator`` as double when ``enough``, else ``default``."""
    return F.when(enough, col_of(numerator).cast("double") / col_of(denominator).cast("double")) \
        .otherwise(F.lit(float(default)))


def record_kind(state: str | Column = "state", duration: str | Column = "duration",
                short_stop_seconds: int = 5) -> Column:
    """``start``, ``short_stop``, ``long_stop`` or ``other`` by state and duration.

    The state is compared exactly: ``a``, ``c`` or padded values are other.
    A stop whose duration is below the limit (negative included) is short.
    """
    state, duration = col_of(state), col_of(duration)
    return (F.when(state == "A", F.lit("start"))
            .when((state == "C") & (duration < F.lit(short_stop_seconds)), F.lit("short_stop"))
            .when(state == "C", F.lit("long_stop"))
            .otherwise(F.lit("other")))
