"""Column expressions shared by all operators."""

from cdrscope.functions.columns import (
    ATM_MARKER,
    TIME_FORMATS,
    age_seconds,
    bucket_end_millis,
    div_toward_zero,
    dslam_of,
    parse_long,
    parse_time,
    ratio_or,
    record_kind,
    slot_of,
    strip_control,
)

__all__ = [
    "ATM_MARKER",
    "TIME_FORMATS",
    "age_seconds",
    "bucket_end_millis",
    "div_toward_zero",
    "dslam_of",
    "parse_long",
    "parse_time",
    "ratio_or",
    "record_kind",
    "slot_of",
    "strip_control",
]
