"""Where texts might repeat: words at which a run of words starts that occurs twice.

Both repeat finders compare whole passages, which is too much to do everywhere.
Any passage of ``length`` words holds ``window`` runs of ``run`` words (run +
window - 1 = length); the one with the smallest hash is its anchor.  Equal
passages have equal anchors, so only places whose anchor occurs again matter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cdrscope.llm.distinct import release
from cdrscope.llm.text import compress, decompress, owners, run_hashes, sequence_hashes, slices, word_hashes

# Anchors per comparison group; larger groups are compared in blocks.
BLOCK_ANCHORS = 4096


def run_length(length: int) -> int:
    """Words per run for passages of ``length`` words: longer runs repeat less by chance, but are denser."""
    return max(1, length // 3)


def anchors(counts: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of passages of ``length`` words within a text.

    Returns the first word of each, its run's hash, and the fewest and most words
    that come before it in the passages it is the anchor of.
    """
    run = run_length(length)
    runs, window = run_hashes(hashes, run), length - run + 1
    least, span = np.arange(len(runs)), 1
    while span < window and len(least) > 1:
        step = min(span, window - span)
        left, right = least[:-step], least[step:]
        least = np.where(runs[left] <= runs[right], left, right)
        span += step
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    passages = np.flatnonzero(left[:max(0, len(hashes) - length + 1)] >= length)
    # The passages of an anchor start at consecutive words.
    at, first, times = np.unique(least[passages], return_index=True, return_counts=True)
    most = at - passages[first]
    return at, runs[at], most - times + 1, most


def with_text_ids(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``docs`` (doc_id, text) with n_words and text_id, which is equal for texts with equal words.

    The columns ``carried`` come along in a struct named row, so no name can clash.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                yield pa.record_batch([*rows.columns, pa.array(counts), pa.array(sequence_hashes(counts, hashes).view(np.int64))],
                                      names=[*rows.schema.names, "n_words", "text_id"])

    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        *([F.struct(*carried).alias("row")] if carried else []))
    return named.mapInArrow(run, StructType([*named.schema, StructField("n_words", LongType()),
                                             StructField("text_id", LongType())]))


def suspects(docs: DataFrame, length: int) -> DataFrame:
    """Texts that may hold repeated passages, with the places where they may.

    ``docs`` comes from :func:`with_text_ids`.  Returns one row per distinct text
    with text_id, text, and places: (at, group, blocks) for each anchor whose run
    occurs more than once.  All occurrences of a passage have an anchor of the
    same group; a group with many anchors should be compared in ``blocks`` parts.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                at, runs, _, _ = anchors(counts, hashes, length)
                owner = owners(counts)[at]
                yield pa.record_batch({
                    "run": pa.array(runs.view(np.int64)), "text_id": rows.column("text_id").take(pa.array(owner)),
                    "at": pa.array((at - (np.cumsum(counts) - counts)[owner]).astype(np.int32))})

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                packed, size = compress(rows.column("text"))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "text_id": rows.column("text_id"),
                                       "text": packed, "size": size})

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in decompress(batch):
                yield rows.select(["text_id", "text", "places"])

    found = docs.mapInArrow(find, "run long, text_id long, at int")
    # The group of a run is the smallest text with it, so a copied text has one group for most runs.
    # Stored, the groups are worked out once, and Spark can split the join below at a run that very many texts hold.
    groups = (found.groupBy("run").agg(F.count("*").alias("n"), F.min("text_id").alias("group")).where("n > 1")
              .checkpoint())
    blocks = (groups.groupBy("group").agg(F.sum("n").alias("n"))
              .select("group", F.ceil(F.col("n") / BLOCK_ANCHORS).cast("int").alias("blocks")).where("blocks > 1"))
    # Blocks are joined to runs, not places: a common run has one row here.
    sized = groups.join(blocks, "group", "left").select("run", "group", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    by_text = (found.join(sized, "run").groupBy("text_id")
               .agg(F.collect_set(F.struct("at", "group", "blocks")).alias("places")))
    first = docs.groupBy("text_id").agg(F.min(F.struct("doc_id")).alias("first"))
    chosen = by_text.join(first, "text_id")
    packed = docs.mapInArrow(pack, "doc_id long, text_id long, text binary, size long")
    return (packed.join(chosen, "text_id").where(F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
            .select("text_id", "text", "size", "places")
            .mapInArrow(unpack, StructType([StructField("text_id", LongType()), StructField("text", StringType()),
                                            chosen.schema["places"]])))
