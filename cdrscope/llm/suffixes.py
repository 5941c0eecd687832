"""Repeated passages from a sparse suffix array.

Only suffixes at anchors (content-selected minimisers) are kept, and of these
only those whose first words occur again.  Sorted, each suffix stands next to the
one it shares most words with.  Neighbours are compared, and matches are extended
to the right and to the left of the anchor.  Where more suffixes start with the same
words than are compared, the passages around the anchor are counted by their hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.llm.anchors import anchors, run_length, suspects, with_text_ids
from cdrscope.llm.tables import read
from cdrscope.llm.text import mix, run_hashes, slices, word_hashes

MIN_WORDS = 50
# How many suffixes before it each one is compared with.  This decides most passages
# at once, in particular those with many copies; any number gives the same result.
NEIGHBOURS = 8
# Places that the hash of a run takes among the words of a suffix.
RUN_WORDS = 2


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many leading words two arrays of suffixes share, row by row; 0 marks a text's end."""
    differs = np.ones((len(one), one.shape[1] + 1), bool)
    differs[:, :-1] = (one != other) | (one == 0)
    return differs.argmax(axis=1)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` words or more of ``docs`` (doc_id, text) that occur elsewhere.

    Returns doc_id, start_word, n_words and copies (documents with exactly the
    same words); a document without repeats has no row.  Touching and overlapping
    passages are one.  Words are runs without ASCII white space.  Null and short
    texts have no passages; repeated rows are copies of one another; other columns
    are ignored.

    The suffixes are range partitioned by their own words and place, so a passage
    that a third of all documents hold is spread over many tasks.
    """
    run = run_length(min_words)
    # A repeated passage holds the whole run at its anchor, so the run's hash stands for its words.
    left, right = min_words - run, RUN_WORDS + min_words - run
    named = with_text_ids(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The run at each anchor, the words to its right, then those to the left, as sortable bytes.

        Only words of passages that have this anchor count; others are 0, like words beyond the text.
        """
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                # Half a hash per word keeps rows short; whole passages of them are as good as unique.
                short = np.maximum((hashes >> np.uint64(32)).astype(np.uint32), 1)
                anchor, runs, fewest, most = anchors(counts, hashes, min_words)
                runs = np.maximum(runs[:, None].view(np.uint32), 1)
                ends = np.cumsum(counts)
                places = rows.column("places")
                size = np.diff(places.offsets.to_numpy())
                at = places.flatten().field("at").to_numpy()
                first = np.repeat(ends - counts, size)
                for low in range(0, len(at), 4096):
                    part = slice(low, low + 4096)
                    word = (first[part] + at[part])[:, None]
                    index = np.concatenate([word + np.arange(run, min_words), word - 1 - np.arange(left)], axis=1)
                    number = np.searchsorted(anchor, word[:, 0])
                    inside = (index < word + min_words - fewest[number, None]) & (index >= word - most[number, None])
                    suffix = np.concatenate([runs[number], np.where(inside, short[np.where(inside, index, 0)], 0)],
                                            axis=1).astype(">u4")
                    yield pa.record_batch({
                        "text_id": rows.column("text_id").take(pa.array(np.repeat(np.arange(len(size)), size)[part])),
                        "at": at[part], "suffix": pa.array([row.tobytes() for row in suffix], pa.binary())})

    def follows(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words two suffixes share from the anchor on; 0 if their runs differ."""
        shared = _shared(one[:, :right], other[:, :right])
        return np.where(shared < RUN_WORDS, 0, shared - RUN_WORDS + run)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each suffix with those just before it; passages that may also occur further off get a hash."""
        for batch in batches:
            if not batch.num_rows:
                continue
            words = np.frombuffer(b"".join(batch.column("suffix").to_pylist()), ">u4").reshape(batch.num_rows, -1)
            # Of the passages that hold the anchor, each is told by its words to the left of it.
            lead = np.arange(left + 1)
            known = np.zeros((len(words), left + 1), bool)
            for gap in range(1, min(NEIGHBOURS + 1, len(words))):
                after = follows(words[gap:], words[:-gap])
                before = _shared(words[gap:, right:], words[:-gap, right:])
                known[gap:] |= (lead >= min_words - after[:, None]) & (lead <= before[:, None])
                found = np.flatnonzero(after + before >= min_words)
                for side in (0, gap):
                    yield places(batch, found + side, -before[found], after[found])
            # Suffixes between two occurrences share the words to the right, so the first one
            # that wasn't compared, or the batch's last, tells if there can be others.
            number = np.arange(len(words))
            after = np.maximum(*(follows(words, words[np.clip(number + step, 0, len(words) - 1)])
                                 for step in (-NEIGHBOURS - 1, NEIGHBOURS + 1)))
            before = _shared(words[:, right:], words[:, right:])
            # One of several compared occurrences stands for all.
            row, lead = np.nonzero((lead >= min_words - after[:, None]) & (lead <= before[:, None]) & ~known)
            some, place = np.unique(row, return_inverse=True)
            if len(some):
                text = np.concatenate([words[some, right:][:, ::-1], words[some, :right]], axis=1)
                hashes = run_hashes(mix(text.ravel()), RUN_WORDS + min_words - run)[place * text.shape[1] + left - lead]
                yield places(batch, row, -lead, min_words - lead, pa.array(hashes.view(np.int64)))

    def places(batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, end: np.ndarray,
               passage: pa.Array | None = None) -> pa.RecordBatch:
        at = batch.column("at").to_numpy()[rows]
        return pa.record_batch({
            "text_id": batch.column("text_id").take(pa.array(rows)), "start": (at + start).astype(np.int32),
            "end": (at + end).astype(np.int32), "passage": pa.nulls(len(rows), pa.int64()) if passage is None else passage})

    order = ["suffix", "text_id", "at"]
    compared = (suspects(named, min_words).mapInArrow(cut, "text_id long, at int, suffix binary")
                .repartitionByRange(*order).sortWithinPartitions(*order)
                .mapInArrow(compare, "text_id long, start int, end int, passage long").checkpoint())
    single = compared.where("passage is not null")
    # Each passage has one anchor, so it is named once per place.
    again = single.groupBy("passage").count().where("count > 1").select("passage")
    found = (compared.where("passage is null").drop("passage")
             .union(single.join(again, "passage").select("text_id", "start", "end")).distinct())
    # Join what overlaps within a text.
    by_start = Window.partitionBy("text_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(
        by_start.rowsBetween(Window.unboundedPreceding, 0))
    passages = (found.withColumn("reached", reached).withColumn("part", part).groupBy("text_id", "part")
                .agg(F.min("start").cast("long").alias("start_word"),
                     (F.max("end") - F.min("start")).cast("long").alias("length")))
    # A text with copies repeats as a whole.
    texts = named.select("doc_id", "text_id", "n_words").checkpoint()
    copies = texts.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1")
    whole = (texts.where(F.col("n_words") >= min_words).join(copies, "text_id")
             .select("doc_id", F.lit(0).cast("long").alias("start_word"), "n_words", "copies"))
    parts = (texts.join(copies, "text_id", "left_anti").join(passages, "text_id")
             .select("doc_id", "start_word", F.col("length").alias("n_words"), F.lit(1).cast("long").alias("copies")))
    return whole.union(parts)


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(read(spark, tables_dir, "documents"))
