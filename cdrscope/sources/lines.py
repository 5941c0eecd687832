"""Reading record files and turning their lines into typed records.

A record line holds 14 comma-separated fields in a fixed order, with no
header and no quoting (commas are never escaped, so CSV parsing does not
apply).  Parsing never throws: a line that cannot be typed is kept aside
with the first reason that fails, in this order:

* ``field_count``   – not exactly 13 commas (blank and comment lines too);
* ``bad_number``    – port, byte counters or duration not a base-10 integer;
* ``bad_timestamp`` – ``last_update`` or ``start_time`` not a valid
  ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss`` time (UTC).

Each field is stripped of characters with codes 0-32 at both ends.  A
termination cause that is empty before stripping becomes ``none``.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.functions import parse_long, parse_time, strip_control
from cdrscope.operators.topology import topology_enrich

FIELD_NAMES = ["last_update", "start_time", "session_id", "state", "phone", "login",
               "nas_port", "bras", "bytes_down", "bytes_up", "duration", "user_ip",
               "last_server", "termination_cause"]
NUMBER_FIELDS = ["nas_port", "bytes_down", "bytes_up", "duration"]
TIME_FIELDS = ["last_update", "start_time"]
FIELD_COUNT = len(FIELD_NAMES)
# File streams read every file that lands, however much older than the newest it is.
MAX_FILE_AGE = "36500d"
# Cause recorded when a line leaves the field empty.
EMPTY_CAUSE = "none"

RECORD_COLUMNS = FIELD_NAMES + ["slot", "dslam", "file_name", "line_no"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reject_reason"]


def cdr_scan(spark: SparkSession, folder: str, stream: bool = False,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every record file under ``folder``: ``file_name, line_no, line``.

    Each file is read whole (``wholetext``) so that line numbers are exact
    without a second look; record files are small, periodic drops.  Large ones
    are for :func:`scan_parts`.  A final newline does not make an extra empty line.
    With ``stream=True`` the folder is read as a file stream, each new file
    once, oldest first.
    """
    if stream:
        reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        files = reader.load(folder)
    else:
        files = spark.read.format("text").option("wholetext", True) \
            .option("recursiveFileLookup", True).load(folder)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return (files
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def scan_parts(spark: SparkSession, source: str) -> DataFrame:
    """Lines of the record files in ``source``, a file or a folder, which several tasks may read in parts.

    Only a line feed ends a line.  ``line_no`` is no number yet but the line's
    ``(part, row)``: where its part of the file starts, and its order in there.
    :func:`number_lines` turns that into the number once lines have been kept.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(source)
    place = F.struct(F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"))
    return files.select(F.col("_metadata.file_path").alias("file_name"), place.alias("line_no"), F.col("value").alias("line"))


def number_lines(kept: DataFrame) -> DataFrame:
    """Replace the places of :func:`scan_parts` by line numbers, counted from 1 in each file.

    A line's number is its order in its part plus the lines of all parts before.
    ``kept`` holds all lines of the files and must be persisted or stored: read
    anew, a file could be cut into other parts.
    """
    part = F.col("line_no.part").alias("part")
    parts = kept.groupBy("file_name", part).agg(F.count("*").alias("n"), F.min("line_no.row").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("start"))
    numbered = kept.withColumn("part", F.col("line_no.part")).join(starts, ["file_name", "part"])
    return numbered.withColumn("line_no", F.col("line_no.row") + F.col("start")).select(*kept.columns)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Lines with their stripped fields and ``reject_reason`` (null when accepted).

    Three projections: split once, strip each field once, then type the
    fields.  Keeping them apart stops Catalyst from inlining the split and
    the stripping into every expression that uses them.
    """
    split = lines.select("file_name", "line_no", "line",
                         F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1).alias("_parts"))
    stripped = split.select(
        "file_name", "line_no", "line",
        F.size("_parts").alias("_count"),
        F.get(F.col("_parts"), FIELD_COUNT - 1).alias("_raw_cause"),
        *[strip_control(F.get(F.col("_parts"), i)).alias(name) for i, name in enumerate(FIELD_NAMES)])
    numbers = {name: parse_long(name) for name in NUMBER_FIELDS}
    times = {name: parse_time(name) for name in TIME_FIELDS}
    typed = []
    for name in FIELD_NAMES:
        if name in numbers:
            typed.append(numbers[name].alias(name))
        elif name in times:
            typed.append(times[name].alias(name))
        elif name == "termination_cause":
            typed.append(F.when(F.length("_raw_cause") == 0, F.lit(EMPTY_CAUSE))
                         .otherwise(F.col(name)).alias(name))
        else:
            typed.append(F.col(name))
    converted = stripped.select("file_name", "line_no", "line", "_count", *typed)
    bad_number = reduce(operator.or_, [F.col(n).isNull() for n in NUMBER_FIELDS])
    bad_time = reduce(operator.or_, [F.col(n).isNull() for n in TIME_FIELDS])
    reason = (F.when(F.col("_count") != FIELD_COUNT, F.lit("field_count"))
              .when(bad_number, F.lit("bad_number"))
              .when(bad_time, F.lit("bad_timestamp")))
    return converted.select("file_name", "line_no", "line", *FIELD_NAMES, reason.alias("reject_reason"))


def accepted_records(validated: DataFrame) -> DataFrame:
    """Typed, topology-enriched records of the accepted lines."""
    ok = validated.filter(F.col("reject_reason").isNull())
    return topology_enrich(ok).select(*RECORD_COLUMNS)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for the quarantine table."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def cdr_parse(lines: DataFrame) -> DataFrame:
    """Accepted records of ``lines(file_name, line_no, line)``."""
    return accepted_records(validate_lines(lines))


def reject_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason."""
    return (rejected_lines(validate_lines(lines))
            .groupBy("file_name", "reject_reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def line_time(lines: DataFrame) -> DataFrame:
    """Lines with ``line_time``: the stripped text before the first comma, as a time."""
    head = strip_control(F.substring_index(F.col("line"), ",", 1))
    return lines.withColumn("line_time", parse_time(head))


def time_slices(lines: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """Each line with the number of its slice counted from the earliest line time.

    ``slice = floor((time - earliest) / slice_seconds)``; lines whose time
    does not parse get a null slice and are kept.  Input order does not
    matter: the earliest time is a scalar subquery over all lines.
    """
    timed = line_time(lines)
    earliest = timed.agg(F.min(F.unix_micros("line_time"))).scalar()
    delta = F.unix_micros("line_time") - earliest
    width = F.lit(int(slice_seconds) * 1_000_000)
    return timed.select("file_name", "line_no", "line",
                        ((delta - F.pmod(delta, width)) / width).cast("bigint").alias("slice"))
