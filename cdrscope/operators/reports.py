"""Reports over the stored result tables.

The three operator views are: the latest session snapshot (per DSLAM, per
BRAS and as a topology tree), rate-change events with their age and DSLAM
id, and one DSLAM's rate history.  Ages count from the newest row of the
table read (``as_of``), not from the wall clock, so a report is
reproducible; an explicit ``as_of_millis`` (for example the wall clock of a
live dashboard) can be passed instead.  ``as_of`` and the latest snapshot
time are scalar subqueries that Spark evaluates once and inlines as
constants.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdrscope.functions import age_seconds

ELEMENT = ["bras", "dslam"]
ROOT_NODE = "Global"
# Level columns of the event chart, in level order -2, -1, +1, +2.
LEVEL_COLUMNS = {-2: "level_m2", -1: "level_m1", 1: "level_p1", 2: "level_p2"}


def table_as_of(table: DataFrame, as_of_millis: int | None = None) -> Column:
    """The report time: ``as_of_millis`` when given, else the table's newest ``time_millis``."""
    if as_of_millis is not None:
        return F.lit(int(as_of_millis)).cast("bigint")
    return table.agg(F.max("time_millis")).scalar()


def latest_snapshot(counts: DataFrame) -> DataFrame:
    """Stored session-count rows of the table-wide latest snapshot only.

    Not the latest row per element: an element whose newest row is older
    has no row.  Repeated stored rows are kept.
    """
    return (counts.filter(F.col("time_millis") == table_as_of(counts))
            .select("dslam", "bras", "sessions"))


def sessions_per_bras(counts: DataFrame) -> DataFrame:
    """Open sessions per BRAS, summed over its DSLAMs in the latest snapshot."""
    return (latest_snapshot(counts).groupBy("bras")
            .agg(F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions")))


def sessions_report(counts: DataFrame) -> DataFrame:
    """Rows of the sessions report: DSLAM rows as stored, then BRAS sums."""
    latest = latest_snapshot(counts)
    dslams = latest.select(F.lit("dslam").alias("kind"), F.col("dslam").alias("name"),
                           "bras", F.col("sessions").cast("bigint").alias("sessions"))
    bras = sessions_per_bras(counts).select(F.lit("bras").alias("kind"), F.col("bras").alias("name"),
                                            "bras", "sessions")
    return dslams.unionByName(bras)


def topology_tree(counts: DataFrame) -> DataFrame:
    """DSLAM nodes under BRAS nodes under a single ``Global`` root, with totals.

    Built with ``rollup`` over the latest snapshot; the root comes from a
    global aggregate so that an empty table still yields ``Global`` with 0.
    """
    latest = latest_snapshot(counts)
    levels = (latest.rollup("bras", "dslam")
              .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                   F.grouping_id().alias("_level")))
    dslam_nodes = levels.filter(F.col("_level") == 0).select(
        F.col("dslam").alias("node"), F.col("bras").alias("parent"), "sessions")
    bras_nodes = levels.filter(F.col("_level") == 1).select(
        F.col("bras").alias("node"), F.lit(ROOT_NODE).alias("parent"), "sessions")
    root = latest.agg(F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions")) \
        .select(F.lit(ROOT_NODE).alias("node"), F.lit(None).cast("string").alias("parent"), "sessions")
    return dslam_nodes.unionByName(bras_nodes).unionByName(root)


def dslam_index(stats: DataFrame) -> DataFrame:
    """Dense ids from 0 for the distinct DSLAMs, in ``(bras, dslam)`` order.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders
    the same).  The global ``row_number`` runs after ``distinct``, where only
    one row per DSLAM remains, so its single partition holds the topology,
    not the traffic.
    """
    dslams = stats.groupBy("dslam").agg(F.min("bras").alias("bras"))
    order = Window.orderBy(F.col("bras").asc_nulls_first(), F.col("dslam").asc_nulls_first())
    return dslams.select((F.row_number().over(order) - 1).cast("int").alias("dslam_id"), "dslam")


def change_level(rate_change: Column, strong_rise: bool = False) -> Column:
    """Event level of a rate change: -2, -1, +1 (+2 with ``strong_rise``), else null."""
    level = (F.when(rate_change < -0.5, F.lit(-2))
             .when(rate_change < -0.25, F.lit(-1)))
    if strong_rise:
        level = level.when(rate_change > 0.5, F.lit(2))
    return level.when(rate_change > 0.25, F.lit(1))


def rate_change_events(stats: DataFrame, strong_rise: bool = False, as_of_millis: int | None = None) -> DataFrame:
    """Stored statistics rows that are rate events, with age and level."""
    as_of = table_as_of(stats, as_of_millis)
    return (stats.select(age_seconds(as_of).alias("age_seconds"), "bras", "dslam",
                         change_level(F.col("rate_change"), strong_rise).alias("level"))
            .filter(F.col("level").isNotNull())
            .select("age_seconds", "bras", "dslam", F.col("level").cast("int").alias("level")))


def rate_events_report(stats: DataFrame, strong_rise: bool = False, as_of_millis: int | None = None) -> DataFrame:
    """Rate events with their DSLAM id (a join to the small DSLAM index)."""
    events = rate_change_events(stats, strong_rise, as_of_millis)
    index = dslam_index(stats)
    return (events.join(index, "dslam", "inner")
            .select("age_seconds", "dslam_id", "dslam", "level"))


def ratio_events(stats: DataFrame, short_ratio: float = 0.3, start_ratio: float = 0.2,
                 as_of_millis: int | None = None) -> DataFrame:
    """Stored buckets with many short stops or few starts, with age and DSLAM id.

    ``measure`` is ``short_stop`` or ``start``; a bucket can give both.  Repeated
    rows count once.
    """
    found = F.array_compact(F.array(
        F.when(F.col("short_stop_ratio") >= short_ratio,
               F.struct(F.lit("short_stop").alias("measure"), F.col("short_stop_ratio").alias("ratio"))),
        F.when(F.col("start_ratio") <= start_ratio,
               F.struct(F.lit("start").alias("measure"), F.col("start_ratio").alias("ratio")))))
    events = (stats.dropDuplicates(["time_millis", *ELEMENT])
              .select(age_seconds(table_as_of(stats, as_of_millis)).alias("age_seconds"), "dslam",
                      F.explode(found).alias("event")))
    return events.join(dslam_index(stats), "dslam").select(
        "event.measure", "age_seconds", "dslam_id", "dslam", "event.ratio")


def event_series(stats: DataFrame, strong_rise: bool = False, as_of_millis: int | None = None) -> DataFrame:
    """One row per event, its DSLAM id in the column of its level, nulls elsewhere.

    A pivot without a shuffle: four conditional columns.
    """
    events = rate_events_report(stats, strong_rise, as_of_millis)
    return events.select(
        "age_seconds",
        *[F.when(F.col("level") == lvl, F.col("dslam_id")).cast("int").alias(name)
          for lvl, name in LEVEL_COLUMNS.items()])


def rate_history(stats: DataFrame, dslam: str, as_of_millis: int | None = None) -> DataFrame:
    """One DSLAM's stored rate, oldest first, with each point's age."""
    as_of = table_as_of(stats, as_of_millis)
    return (stats.filter(F.col("dslam") == F.lit(dslam))
            .select(age_seconds(as_of).alias("age_seconds"), "cdr_rate", "time_millis")
            .orderBy("time_millis")
            .select("age_seconds", "cdr_rate"))


def stats_freshness(stats: DataFrame, as_of_millis: int | None = None) -> DataFrame:
    """Per element: its newest statistics time and its age against the table's newest."""
    as_of = table_as_of(stats, as_of_millis)
    return (stats.groupBy(*ELEMENT).agg(F.max("time_millis").alias("last_time_millis"))
            .select("bras", "dslam", "last_time_millis",
                    age_seconds(as_of, "last_time_millis").alias("age_seconds")))


def event_drilldown(stats: DataFrame, dslam_id: int, as_of_millis: int | None = None) -> DataFrame:
    """Resolve a DSLAM id to its DSLAM and return that DSLAM's stored rate history."""
    as_of = table_as_of(stats, as_of_millis)
    chosen = dslam_index(stats).filter(F.col("dslam_id") == F.lit(dslam_id)).select("dslam")
    return (stats.join(chosen, "dslam", "left_semi")
            .select("dslam", age_seconds(as_of).alias("age_seconds"), "cdr_rate"))


def _json_scalar(item: Column) -> Column:
    """The JSON text of one value (rendered as a one-element array, unwrapped)."""
    one = F.to_json(F.array(item))
    return one.substr(F.lit(2), F.length(one) - F.lit(2))


def _json_items(*items: Column) -> Column:
    """A JSON array text of mixed-type items, e.g. ``["b1/2","b1",7]``."""
    return F.concat(F.lit("["), F.concat_ws(",", *[_json_scalar(i) for i in items]), F.lit("]"))


def _entries(rows: DataFrame, text: Column, k1: Column | None = None, k2: Column | None = None,
             k3: Column | None = None) -> DataFrame:
    """Entries of one JSON list or object with their sort key ``(k1, k2, k3)``."""
    return rows.select(
        (k1 if k1 is not None else F.lit(None)).cast("bigint").alias("k1"),
        (k2 if k2 is not None else F.lit(None)).cast("string").alias("k2"),
        (k3 if k3 is not None else F.lit(None)).cast("bigint").alias("k3"),
        text.alias("text"))


def document_parts(spark, pieces: list) -> DataFrame:
    """A JSON document as ordered text rows: ``(piece, k1, k2, k3, text)``.

    ``pieces`` alternates literal text and entry DataFrames (from
    :func:`_entries`).  Entries of a piece are separated by commas: each
    gets a leading comma except the piece's first, found with a small
    per-piece minimum; no task ever holds a whole list.  Sorted by
    ``(piece, k1, k2, k3)`` and written as text, the part files concatenate
    in name order to the document.
    """
    frames = []
    for position, piece in enumerate(pieces):
        if isinstance(piece, str):
            frames.append(spark.range(1).select(
                F.lit(position).alias("piece"), F.lit(None).cast("bigint").alias("k1"),
                F.lit(None).cast("string").alias("k2"), F.lit(None).cast("bigint").alias("k3"),
                F.lit(piece).alias("text"), F.lit(None).cast("string").alias("k4")))
            continue
        # Equal entries become one row that repeats the text, so only one row is the first.
        keyed = (piece.groupBy("k1", "k2", "k3", "text").count()
                 .withColumn("key", F.struct("k1", "k2", "k3", "text"))
                 .withColumn("text", F.array_join(F.array_repeat("text", F.col("count").cast("int")), ",")))
        first = keyed.agg(F.min("key").alias("first_key"))
        marked = keyed.join(first, keyed["key"].eqNullSafe(first["first_key"]), "left")
        frames.append(marked.select(
            F.lit(position).alias("piece"), "k1", "k2", "k3",
            F.when(F.col("first_key").isNotNull(), F.col("text"))
            .otherwise(F.concat(F.lit(","), F.col("text"))).alias("text"), F.col("key.text").alias("k4")))
    parts = frames[0]
    for frame in frames[1:]:
        parts = parts.unionByName(frame)
    return parts.orderBy("piece", F.col("k1").asc_nulls_first(), F.col("k2").asc_nulls_first(),
                         F.col("k3").asc_nulls_first(), F.col("k4").asc_nulls_first()).drop("k4")


def sessions_document(counts: DataFrame) -> DataFrame:
    """The sessions report as ordered JSON parts (see :func:`document_parts`).

    ``sessionsPerDslam`` lists ``[dslam, bras, sessions]`` and
    ``sessionsPerBras`` lists ``[bras, sessions]``.
    """
    latest = latest_snapshot(counts)
    per_dslam = _entries(latest, _json_items(F.col("dslam"), F.col("bras"), F.col("sessions")),
                         k1=F.col("sessions"), k2=F.concat_ws("/", F.col("dslam"), F.col("bras")))
    per_bras = _entries(sessions_per_bras(counts), _json_items(F.col("bras"), F.col("sessions")),
                        k2=F.col("bras"))
    return document_parts(counts.sparkSession, ['{"sessionsPerDslam":[', per_dslam,
                                                '],"sessionsPerBras":[', per_bras, "]}"])


def rate_events_document(stats: DataFrame, strong_rise: bool = False,
                         as_of_millis: int | None = None) -> DataFrame:
    """The rate events report as ordered JSON parts.

    ``dslamMap`` maps every DSLAM id to its DSLAM, ``events`` lists
    ``[age_seconds, dslam_id, level]`` and ``maxTime`` is the age of the
    newest row (0 unless ``as_of_millis`` is given).
    """
    index = dslam_index(stats)
    dslam_map = _entries(index, F.concat(_json_scalar(F.col("dslam_id").cast("string")), F.lit(":"),
                                         _json_scalar(F.col("dslam"))),
                         k1=F.col("dslam_id"))
    events = _entries(rate_events_report(stats, strong_rise, as_of_millis),
                      _json_items(F.col("age_seconds"), F.col("dslam_id"), F.col("level")),
                      k1=F.col("age_seconds"), k3=F.col("dslam_id") * 8 + F.col("level") + 2)
    newest = _entries(stats.agg(F.max("time_millis").alias("newest")),
                      F.coalesce(age_seconds(table_as_of(stats, as_of_millis), F.col("newest")).cast("string"),
                                 F.lit("null")))
    return document_parts(stats.sparkSession, ['{"dslamMap":{', dslam_map, '},"events":[', events,
                                               '],"maxTime":', newest, "}"])


def ratio_events_document(stats: DataFrame, measure: str, short_ratio: float = 0.3, start_ratio: float = 0.2,
                          as_of_millis: int | None = None) -> DataFrame:
    """The ratio events of one ``measure`` as ordered JSON parts: ``dslamMap``, and ``events`` of [age_seconds, dslam_id, ratio]."""
    dslam_map = _entries(dslam_index(stats), F.concat(_json_scalar(F.col("dslam_id").cast("string")), F.lit(":"),
                                                      _json_scalar(F.col("dslam"))), k1=F.col("dslam_id"))
    chosen = ratio_events(stats, short_ratio, start_ratio, as_of_millis).where(F.col("measure") == measure)
    events = _entries(chosen, _json_items(F.col("age_seconds"), F.col("dslam_id"), F.col("ratio")),
                      k1=F.col("age_seconds"), k3=F.col("dslam_id"))
    return document_parts(stats.sparkSession, ['{"dslamMap":{', dslam_map, '},"events":[', events, "]}"])


def rate_history_document(stats: DataFrame, dslam: str, as_of_millis: int | None = None) -> DataFrame:
    """One DSLAM's rate history as ordered JSON parts: ``cdrRates`` and ``dslam``."""
    rows = rate_history_points(stats, dslam, as_of_millis)
    points = _entries(rows, _json_items(F.col("age_seconds"), F.col("cdr_rate")), k1=F.col("time_millis"))
    return document_parts(stats.sparkSession, ['{"cdrRates":[', points,
                                               '],"dslam":' + json.dumps(dslam) + "}"])


def rate_history_points(stats: DataFrame, dslam: str, as_of_millis: int | None = None) -> DataFrame:
    as_of = table_as_of(stats, as_of_millis)
    return (stats.filter(F.col("dslam") == F.lit(dslam))
            .select(age_seconds(as_of).alias("age_seconds"), "cdr_rate", "time_millis"))
