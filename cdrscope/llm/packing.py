"""Packing documents into training sequences of several lengths.

Every document is tokenized and closed with an end id.  What exceeds the longest
window is cut into full windows; the rest is routed to the smallest window that
holds it.  Each tier, longest first, is packed document by document, and the gap
that a document leaves is filled with whole documents of shorter tiers, then with
the head of one more.  So all windows are full, except the last ones of a task.
Windows have power-of-two lengths, and windows of equal length are dealt to step
groups that hold equally many tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cdrscope.llm.tables import read
from cdrscope.llm.text import slices
from cdrscope.llm.tokenizing import encode_texts, vocabulary

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 64 * 2048

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window long, step_group long")


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + len(ids)`` of a document with ``total`` tokens."""
    doc_id: int | None
    start: int
    total: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:length]),
                self._replace(start=self.start + length, ids=self.ids[length:]))


class Packer:
    """Packs the documents of one task, in blocks that bound its memory."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        if any(size & (size - 1) for size in windows) or list(windows) != sorted(set(windows)):
            raise ValueError("windows must be ascending powers of two")
        self.windows = windows
        self._step_tokens = step_tokens
        self._made: Counter[int] = Counter()
        # Pieces that wait for a window, shortest first, and their lengths.
        self._lengths: list[int] = []
        self._waiting: list[Piece] = []

    def _wait(self, piece: Piece) -> None:
        at = bisect_left(self._lengths, len(piece.ids))
        self._lengths.insert(at, len(piece.ids))
        self._waiting.insert(at, piece)

    def _take(self, at: int) -> Piece:
        del self._lengths[at]
        return self._waiting.pop(at)

    def add(self, piece: Piece) -> Iterator[tuple[int, int, list[Piece]]]:
        """Take in a document; yields the windows that it fills on its own."""
        longest = self.windows[-1]
        while len(piece.ids) >= longest:
            full, piece = piece.cut(longest)
            yield self._window(longest, [full])
        if len(piece.ids):
            self._wait(piece)

    def _window(self, size: int, pieces: list[Piece]) -> tuple[int, int, list[Piece]]:
        group = self._made[size] * size // self._step_tokens
        self._made[size] += 1
        return size, group, pieces

    def pack(self, last: bool = False) -> Iterator[tuple[int, int, list[Piece]]]:
        """Full windows (size, step group, pieces) from what waits; with ``last``, all the rest too."""
        held = sum(self._lengths)
        while held >= self.windows[-1] or last and held:
            # The longest document names the window; near the end, the largest one that can be filled.
            size = next(w for w in self.windows if w >= self._lengths[-1])
            if held < size:
                size = max((w for w in self.windows if w <= held), default=self.windows[0])
            pieces, gap = [], size
            while gap and self._waiting:
                at = bisect_right(self._lengths, gap) - 1
                if at >= 0:
                    pieces.append(self._take(at))
                else:
                    head, rest = self._take(0).cut(gap)
                    pieces.append(head)
                    self._wait(rest)
                gap -= len(pieces[-1].ids)
            held -= size - gap
            yield self._window(size, pieces)


def pack_documents(docs: DataFrame, model: bytes, end_id: int = 1,
                   windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS,
                   block_tokens: int = 1 << 21) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences; one row per piece.

    A piece is ``length`` tokens of document ``doc_id`` from its token ``start``;
    it lies at ``offset`` of sequence ``sequence_id``, which has room for
    ``window`` tokens and belongs to ``step_group`` of that window length and
    task.  Together the pieces of a document hold each of its ``doc_tokens`` ids
    once.  Only the last sequence of a task can be shorter than its window.

    A null text is an empty one and gives its end id; repeated rows are packed
    like others; other columns are ignored; an empty table gives no rows.  Each
    task packs its own input partition ``block_tokens`` tokens at a time, so
    there is no shuffle and memory doesn't grow with the input.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, task, made = Packer(windows, step_tokens), TaskContext.get().partitionId(), 0

        def rows(sequences: Iterable[tuple[int, int, list[Piece]]]) -> Iterator[tuple]:
            nonlocal made
            for window, group, pieces in sequences:
                offset, sequence = 0, task << 40 | made
                made += 1
                for doc_id, start, total, ids in pieces:
                    yield (doc_id, start, len(ids), zlib.crc32(ids.astype("<u4")), total,
                           sequence, offset, window, group)
                    offset += len(ids)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*found)],
                                   names=[field.split()[0] for field in SCHEMA.split(", ")])

        found, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = encode_texts(shared.value, part.column("text"), end_id, drops_blanks=True)
                for doc_id, start, end in zip(part.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    found += rows(packer.add(Piece(doc_id, 0, int(end - start), ids[start:end])))
                held += len(ids)
                if held >= block_tokens:
                    found += rows(packer.pack())
                    held = 0
                if found:
                    yield batch_of(found)
                    found = []
        found += rows(packer.pack(last=True))
        if found:
            yield batch_of(found)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))
