"""Removing passages that occur more than once, found with suffix automata.

Places that might repeat are gathered in reference shards of bounded size.  Each
shard gets a suffix automaton over its passages, which counts how often every
sequence of words occurs.  Streaming the passages through it gives, at every
word, the length of the longest sequence ending there that occurs elsewhere too;
where that reaches the threshold, the words are removed.  Passages of a group that
takes several shards are also counted by hash over all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cdrscope.llm.anchors import run_length, suspects, with_text_ids
from cdrscope.llm.tables import read
from cdrscope.llm.text import ASCII_BLANKS, owners, slices, text_runs, word_hashes, words

MIN_WORDS = 35


class SuffixAutomaton:
    """All word sequences within a set of passages, and how often each occurs."""

    def __init__(self, passages: list[list[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length, self._times = [-1], [0], [0]
        for passage in passages:
            last = 0
            for word in passage:
                last = self._extend(last, word)
                self._times[last] += 1
        times, link = self._times, self._link
        order = np.argsort(self._length, kind="stable")[:0:-1].tolist()
        for state in order:
            times[link[state]] += times[state]
        # The longest suffix of each state's sequences that occurs twice.
        self._repeated = [0] * len(link)
        for state in reversed(order):
            self._repeated[state] = self._length[state] if times[state] > 1 else self._repeated[link[state]]

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        self._times.append(0)
        return len(self._link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A state for the sequences of ``target`` no longer than those of ``state`` and ``word``."""
        clone = self._add(self._next[target].copy(), self._length[state] + 1, self._link[target])
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        target = self._next[last].get(word)
        if target is not None:
            return target if self._length[target] == self._length[last] + 1 else self._split(last, word, target)
        new = self._add({}, self._length[last] + 1, 0)
        while last >= 0 and word not in self._next[last]:
            self._next[last][word] = new
            last = self._link[last]
        if last >= 0:
            target = self._next[last][word]
            self._link[new] = target if self._length[target] == self._length[last] + 1 else self._split(last, word, target)
        return new

    def repeated_lengths(self, passage: list[int]) -> np.ndarray:
        """At each word of a passage of the automaton: the longest sequence ending there that occurs twice."""
        state, found = 0, []
        for word in passage:
            state = self._next[state][word]
            found.append(self._repeated[state])
        return np.array(found, np.int64)


def _pieces(places: list[dict], size: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Stretches (group, blocks, start, end) of a text of ``size`` words around its places."""
    before = length - run_length(length)
    open_: dict[int, list[int]] = {}
    for place in sorted(places, key=lambda place: place["at"]):
        group, start, end = place["group"], max(0, place["at"] - before), min(size, place["at"] + length)
        last = open_.get(group)
        if last and start <= last[2]:
            last[2] = end
            continue
        if last:
            yield group, *last
        open_[group] = [place["blocks"], start, end]
    for group, last in open_.items():
        yield group, *last


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of words covered by passages of ``min_words`` words that occur elsewhere.

    ``docs`` comes from :func:`cdrscope.llm.anchors.with_text_ids`.  Returns
    text_id, start and end (word numbers) for distinct texts; stretches may
    overlap.  Copies of a whole text aren't repeats here.
    """
    piece = "group long, block int, split boolean, text_id long, start int, words binary"

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, hashes = word_hashes(rows.column("text"))
                first, found = np.cumsum(counts) - counts, []
                for text_id, places, start, size in zip(rows.column("text_id").to_pylist(), rows.column("places").to_pylist(),
                                                        first.tolist(), counts.tolist()):
                    for group, blocks, low, high in _pieces(places, size, min_words):
                        found.append((group, text_id % blocks, blocks > 1, text_id, low,
                                      hashes[start + low:start + high].tobytes()))
                if found:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), (
                        pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()))],
                        names=["group", "block", "split", "text_id", "start", "words"])

    def judge(held: list[tuple[int, int, bytes]], split: bool) -> Iterator[pa.RecordBatch]:
        passages = [np.frombuffer(content, np.uint64) for _, _, content in held]
        automaton = SuffixAutomaton([passage.tolist() for passage in passages]) if len(held) > 1 or len(passages[0]) > min_words else None
        for (text_id, start, _), passage in zip(held, passages):
            lengths = automaton.repeated_lengths(passage.tolist()) if automaton else np.zeros(len(passage), np.int64)
            repeats = lengths[min_words - 1:] >= min_words
            edge = np.diff(np.concatenate([[0], repeats.astype(np.int8), [0]]))
            starts, ends = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) + min_words - 1
            if len(starts):
                yield pa.record_batch({"text_id": np.full(len(starts), text_id), "start": (start + starts).astype(np.int32),
                                       "end": (start + ends).astype(np.int32), "passage": pa.nulls(len(starts), pa.int64())})
        if split:
            sizes = np.array([len(passage) for passage in passages])
            runs, at = text_runs(sizes, np.concatenate(passages), min_words)
            runs, once = np.unique(runs, return_index=True)
            owner = owners(sizes)[at[once]]
            start = at[once] - (np.cumsum(sizes) - sizes)[owner] + np.array([start for _, start, _ in held])[owner]
            yield pa.record_batch({"text_id": np.array([text_id for text_id, _, _ in held])[owner],
                                   "start": start.astype(np.int32), "end": (start + min_words).astype(np.int32),
                                   "passage": runs.view(np.int64)})

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one shard are consecutive; one shard is held at a time."""
        key, held = None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != key:
                    if held:
                        yield from judge(held, key[2])
                    key, held = row[:3], []
                held.append(row[3:])
        if held:
            yield from judge(held, key[2])

    judged = (suspects(docs, min_words).mapInArrow(cut, piece)
              .repartition("group", "block").sortWithinPartitions("group", "block")
              .mapInArrow(stream, "text_id long, start int, end int, passage long").checkpoint())
    # A group in several shards: each shard names every passage once, and these are counted over all.
    single = judged.where("passage is not null")
    place = F.struct("text_id", "start")
    again = single.groupBy("passage").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    return judged.where("passage is null").drop("passage").union(
        single.join(again, "passage").select("text_id", "start", "end"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, carried: Sequence[str] = ()) -> DataFrame:
    """Remove repeated passages from the texts of ``docs`` (doc_id, text).

    A passage of ``min_words`` consecutive words repeats if the same words also
    start anywhere else, in the same text or another; all words that it covers go,
    in every occurrence.  Words are runs without ASCII white space.  Passages are
    judged on the input, not on what is left.  Returns doc_id, n_words, n_removed
    and kept (the remaining words, joined by one space) for every row; a null
    text has no words.  Repeated rows are copies and lose every passage that is
    long enough.  With ``carried``, the struct row holds these columns; other
    columns are ignored.
    """
    named = with_text_ids(docs, carried)
    copies = named.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1")
    stretches = repeated_stretches(named, min_words).groupBy("text_id").agg(
        F.collect_set(F.struct("start", "end")).alias("stretches"))
    marked = named.join(stretches.join(copies, "text_id", "full"), "text_id", "left").drop("text_id")
    others = [name for name in marked.columns if name in ("doc_id", "row", "n_words")]

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, pieces = words(rows.column("text"), ASCII_BLANKS)
                first = np.cumsum(counts) - counts
                change = np.zeros(len(pieces) + 1, np.int64)
                for start, size, copied, found in zip(first.tolist(), counts.tolist(), rows.column("copies").to_pylist(),
                                                      rows.column("stretches").to_pylist()):
                    if copied and size >= min_words:
                        found = [{"start": 0, "end": size}]
                    for stretch in found or ():
                        change[start + stretch["start"]] += 1
                        change[start + stretch["end"]] -= 1
                keep = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(pieces))]
                kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pieces.filter(pa.array(keep)))
                yield pa.record_batch(
                    [*(rows.column(name) for name in others), pa.array(counts - np.diff(left)),
                     pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                    names=[*others, "n_removed", "kept"])

    return marked.mapInArrow(remove, StructType([
        *(marked.schema[name] for name in others), StructField("n_removed", LongType()), StructField("kept", StringType())]))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated passages: word counts and a digest of what is kept."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
