"""Similarity join of documents by the Jaccard index of their word n-grams.

Every distinct text gets a MinHash signature, cut into bands of equal length; texts
that share a band are candidates.  Bands are as long as they can be for pairs at the
threshold to be found with the target recall.  Candidates are then verified on their
whole n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.distinct import release
from cdrscope.llm.graph import components
from cdrscope.llm.tables import read
from cdrscope.llm.text import owners, sequence_hashes, slices, text_runs, word_hashes

WORDS = 5
THRESHOLD = 0.8
# Bands of a signature, and the most bytes that one may have.
TREES = 40
LABEL_LENGTH = 10
RECALL = 0.9999
# Candidate groups beyond this many texts are compared block by block, in several tasks.
BLOCK_TEXTS = 512


def prefix_length(threshold: float, trees: int = TREES, longest: int = LABEL_LENGTH,
                  recall: float = RECALL) -> int:
    """The longest band that finds pairs at ``threshold`` with ``recall`` at least."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def ngrams(counts: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and the text of each; shorter texts have one, themselves."""
    runs, at = text_runs(counts, hashes, length)
    owner = owners(counts)[at]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        runs = np.concatenate([runs, sequence_hashes(counts, hashes)[short]])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    return runs, owner


def labels(runs: np.ndarray, owner: np.ndarray, texts: int, trees: int, length: int) -> np.ndarray:
    """The bands of each text, of ``length`` bytes: array (texts, trees, length)."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, trees * length, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, trees * length, np.uint32)
    signature = np.zeros((texts, trees * length), np.uint8)
    if len(runs):
        low = runs.astype(np.uint32)
        filled, starts = np.unique(owner, return_index=True)
        for number in range(trees * length):
            least = np.minimum.reduceat(low * factors[number] + shifts[number], starts)
            signature[filled, number] = (least * np.uint32(2654435761)) >> np.uint32(24)
    return signature.reshape(texts, trees, length)


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of ``sets`` have a Jaccard index of ``threshold`` at least."""
    sizes = np.array([len(x) for x in sets])
    owner = owners(sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = (np.cumsum(shared) - 1)[column]
    owner, place = owner[shared[column]], place[shared[column]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(place, [start, start + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - start)), np.float32)
        part[owner[low:high], place[low:high] - start] = 1
        common += part @ part.T
    return common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS,
                  trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """Join the texts of ``docs`` (doc_id, text) that are similar; one row per document.

    Two texts are linked if the sets of their ``words``-word n-grams have a
    Jaccard index of ``threshold`` or more; words are runs without ASCII white
    space, and a text with fewer words is a single n-gram.  Returns doc_id,
    class_id (the smallest doc_id that links lead to) and n_links (the number of
    other documents linked directly, copies included), with text_id (as in
    :func:`cdrscope.llm.anchors.with_text_ids`) and root (the same for all texts of
    a class, and null without words), which tell rows with equal ids apart.  Null texts and texts
    without words are linked to nothing and are classes of their own.  Rows that
    repeat an id are documents like others; other columns are ignored.

    Copies are counted, not joined: only distinct texts are compared.  Texts that
    share a band are first tied to the smallest text with it, which gives
    groups of candidates without listing pairs; groups are compared in blocks of
    bounded size that return link counts and one tie per text.
    """
    length = prefix_length(threshold, trees, recall=recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                runs, owner = ngrams(counts, hashes, words)
                signature = labels(runs, owner, len(counts), trees, length)
                keys = np.insert(signature, 0, np.arange(trees, dtype=np.uint8)[:, None].T, axis=2)
                flat = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(length + 1), len(counts) * trees, [None, pa.py_buffer(keys.tobytes())])
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "text_id": pa.array(sequence_hashes(counts, hashes).view(np.int64), mask=counts == 0),
                    "labels": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(counts) + 1) * trees, pa.int32()), flat.cast(pa.binary()))})

    signed = docs.mapInArrow(sign, "doc_id long, text_id long, labels array<binary>").checkpoint()
    texts = signed.where("text_id is not null").groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("labels").alias("labels"))
    nodes = texts.select("text_id", F.explode("labels").alias("node"))
    hubs = nodes.groupBy("node").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    ties = nodes.join(hubs, "node").select(F.col("text_id").alias("a"), F.col("hub").alias("b"))
    tied = components(ties)
    groups = tied.union(tied.select("root", "root").distinct()).toDF("text_id", "group")
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    members = (groups.join(sizes, "group").join(texts.drop("labels"), "text_id")
               .withColumn("own", F.pmod(F.xxhash64("text_id"), "blocks")))
    # A text goes to one task for each block that its own is compared with.
    asked = (docs.join(members, docs["doc_id"].eqNullSafe(members["first_id"])).drop("doc_id", "first_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one comparison are consecutive; only their n-gram sets are held."""
        release()
        key, held = None, {}
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                found = sequence_hashes(counts, hashes).view(np.int64)
                runs, owner = ngrams(counts, hashes, words)
                edges = np.searchsorted(owner, np.arange(len(counts) + 1))
                columns = [rows.column(name).to_pylist() for name in ("group", "low", "high", "text_id", "own", "copies")]
                for at, (group, low, high, text_id, own, copies) in enumerate(zip(*columns)):
                    if (group, low, high) != key:
                        if len(held) > 1:
                            yield links(key, held)
                        key, held = (group, low, high), {}
                    # Rows may share an id; only the text that was meant counts, and once.
                    if found[at] == text_id:
                        held[text_id] = own, copies, np.unique(runs[edges[at]:edges[at + 1]])
        if len(held) > 1:
            yield links(key, held)

    def links(key: tuple, held: dict[int, tuple]) -> pa.RecordBatch:
        ids, own = np.array(list(held)), np.array([own for own, _, _ in held.values()])
        copies = np.array([copies for _, copies, _ in held.values()])
        linked = _similar([runs for _, _, runs in held.values()], threshold)
        np.fill_diagonal(linked, False)
        if key[1] != key[2]:
            linked &= own[:, None] != own
        root = ids.copy()
        while True:
            # Each text takes the smallest root among its links until none changes.
            least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        some = linked.any(axis=1)
        return pa.record_batch({"text_id": ids[some], "n": (linked @ copies)[some], "root": root[some]})

    compared = (asked.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
                .select("group", "low", "high", "text_id", "own", "copies", "text")
                .mapInArrow(compare, "text_id long, n long, root long").checkpoint())
    joined = components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    counted = compared.groupBy("text_id").agg(F.sum("n").alias("n"))
    placed = (texts.drop("labels").join(counted, "text_id", "left")
              .join(joined.withColumnRenamed("node", "text_id"), "text_id", "left")
              .withColumn("root", F.coalesce("root", "text_id")))
    classes = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    placed = placed.join(classes, "root").select(
        "text_id", "root", "class_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_id").join(placed, "text_id", "left").select(
        "doc_id", F.when(F.col("text_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_id", "root")


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS,
                       trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of :func:`similar_texts`."""
    return similar_texts(docs, threshold, words, trees, recall).select("doc_id", "class_id", "n_links")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate documents over the whole table."""
    return similarity_classes(read(spark, tables_dir, "documents"))
