"""Placing records in the network topology, and masking out-of-service elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.functions import dslam_of, slot_of, strip_control

ELEMENT = ["bras", "dslam"]

# Outage kinds that remove traffic; any other kind in the list is ignored.
OUTAGE_KINDS = ("bras", "slot", "dslam")


def topology_enrich(records: DataFrame) -> DataFrame:
    """Add ``slot`` (decoded from ``nas_port``) and ``dslam`` (``bras/slot``).

    A row-wise projection: no shuffle, and it fuses into the scan's
    whole-stage code.
    """
    return (records
            .withColumn("slot", slot_of("nas_port", "session_id"))
            .withColumn("dslam", dslam_of("bras", "slot")))


def normalize_outages(outages: DataFrame) -> DataFrame:
    """Clean an outage list to distinct ``(kind, value)`` pairs.

    Kind and value are stripped of characters with codes 0-32, the kind is
    compared case-insensitively and unknown kinds are dropped.
    """
    return (outages
            .select(F.lower(strip_control("kind")).alias("kind"),
                    strip_control("value").alias("value"))
            .filter(F.col("kind").isin(*OUTAGE_KINDS))
            .distinct())


def exclude_elements(records: DataFrame, outages: DataFrame) -> DataFrame:
    """Remove the traffic of listed BRAS, slots (on every BRAS) and DSLAMs.

    ``records`` must carry ``bras``, ``slot`` and ``dslam`` (see
    :func:`topology_enrich`).  Three equi anti-joins, one per kind, keep
    the joins hashable; Spark broadcasts each outage side only when its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    otherwise shuffles, so a long outage list still plans safely.
    """
    clean = normalize_outages(outages)
    bras = clean.filter(F.col("kind") == "bras").select(F.col("value").alias("_out_bras"))
    slots = (clean.filter(F.col("kind") == "slot")
             .select(F.col("value").try_cast("bigint").alias("_out_slot"))
             .filter(F.col("_out_slot").isNotNull()))
    dslams = clean.filter(F.col("kind") == "dslam").select(F.col("value").alias("_out_dslam"))
    kept = records.join(bras, records["bras"] == bras["_out_bras"], "left_anti")
    kept = kept.join(slots, kept["slot"] == slots["_out_slot"], "left_anti")
    kept = kept.join(dslams, kept["dslam"] == dslams["_out_dslam"], "left_anti")
    return kept
