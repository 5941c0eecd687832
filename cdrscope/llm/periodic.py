"""Periodic runs: stretches of a text that repeat the same words over and over.

Every run is found, by the theorem that each contains a longest Lyndon word (in
one of two word orders) as its period.  Suffix trees of the words and of their
reversal, built with Ukkonen's algorithm, tell how far two places read alike in
both directions: the depth of the leaves' lowest common ancestor, which is the
least depth on the Euler tour between them.

Few texts repeat themselves.  Half of a run repeats at the distance of its period,
so only stretches of words whose neighbourhood occurs again nearby go into the
trees; no run lies anywhere else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrscope.llm.tables import prepare
from cdrscope.llm.text import mix, owners, run_hashes, slices, string_hashes, words

MIN_WORDS = 12


class SuffixTree:
    """Ukkonen's tree of a sequence of numbers below its length whose last one is unique."""

    def __init__(self, sequence: list[int]):
        size = self._size = len(sequence)
        self._parent, self._begin, self._depth, self._suffix = [0], [0], [0], [-1]
        parent, begin, depth, suffix, link = self._parent, self._begin, self._depth, self._suffix, [0]
        child: dict[int, int] = {}
        node = edge = along = waiting = 0
        for at, symbol in enumerate(sequence):
            waiting += 1
            split = 0
            while waiting:
                if not along:
                    edge = at
                key = node * size + sequence[edge]
                below = child.get(key)
                if below is not None:
                    length = depth[below] - depth[node] if suffix[below] < 0 else size
                    if along >= length:
                        node, edge, along = below, edge + length, along - length
                        continue
                    if sequence[begin[below] + along] == symbol:
                        link[split] = node
                        along += 1
                        break
                    middle = len(parent)
                    child[key] = middle
                    parent.append(node)
                    begin.append(begin[below])
                    depth.append(depth[node] + along)
                    suffix.append(-1)
                    link.append(0)
                    begin[below] += along
                    parent[below] = middle
                    child[middle * size + sequence[begin[below]]] = below
                else:
                    middle = node
                link[split] = split = middle
                child[middle * size + symbol] = len(parent)
                parent.append(middle)
                begin.append(at)
                suffix.append(at - waiting + 1)
                depth.append(size - suffix[-1])
                link.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        self._symbol = np.array(sequence)[begin]

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place among all when numbers compare by ``order``, and the least depth before each place."""
        parent, depth, suffix = np.array(self._parent), self._depth, self._suffix
        parent[0] = -1
        ranked = np.lexsort((-order[self._symbol], parent))
        first = np.searchsorted(parent[ranked], np.arange(len(parent) + 1)).tolist()
        children, above = ranked.tolist(), self._parent
        leaves, lows, climbing, stack = [], [], True, children[first[0]:first[1]]
        while stack:
            node = stack.pop()
            if climbing:
                lows.append(depth[above[node]])
            climbing = suffix[node] >= 0
            if climbing:
                leaves.append(suffix[node])
            else:
                stack += children[first[node]:first[node + 1]]
        places = np.empty(self._size, np.int64)
        places[leaves] = np.arange(self._size)
        return places, np.array(lows)


def common_lengths(places: np.ndarray, lows: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many numbers agree from each of ``one`` on with those from ``other`` on (different places)."""
    one, other = places[one], places[other]
    low, high = np.minimum(one, other) + 1, np.maximum(one, other) + 1
    level = np.frexp(high - low)[1] - 1
    result, least = np.zeros(len(one), np.int64), lows
    for power in range(int(level.max(initial=-1)) + 1):
        asked = np.flatnonzero(level == power)
        result[asked] = np.minimum(least[low[asked]], least[high[asked] - (1 << power)])
        least = np.minimum(least[:-(1 << power)], least[1 << power:])
    return result


def _next_smaller(places: np.ndarray) -> np.ndarray:
    """For each suffix the next one that is smaller; the last one has itself."""
    values = places.tolist()
    following, open_ = list(range(len(values))), []
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            following[open_.pop()] = at
        open_.append(at)
    return np.array(following)


def runs(sequences: list[np.ndarray], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal runs of ``sequences``: the sequence's number, start, length and smallest period."""
    sizes = np.array([len(sequence) for sequence in sequences])
    bars = np.concatenate([[0], np.cumsum(sizes + 1)])
    # Bars between the sequences all differ and are smaller than any word, so nothing reads alike across one.
    _, numbers = np.unique(np.concatenate(sequences), return_inverse=True)
    joined = np.empty(bars[-1] + 1, np.int64)
    joined[bars] = np.arange(len(bars))
    inside = np.ones(len(joined), bool)
    inside[bars] = False
    joined[inside] = numbers + len(bars)
    up = np.arange(len(joined))
    down = np.where(up < len(bars), up, len(bars) + len(joined) - up)
    forward = SuffixTree(joined.tolist())
    backward = SuffixTree(joined[::-1].tolist()).tour(up)
    places, lows = forward.tour(up)
    found = []
    for order in (places, forward.tour(down)[0]):
        start = np.flatnonzero(inside)
        after = _next_smaller(order)[start]
        right = common_lengths(places, lows, start, after)
        left = common_lengths(*backward, len(joined) - start, len(joined) - after)
        length, period = after - start + left + right, after - start
        long = length >= np.maximum(min_words, 2 * period)
        found.append(np.stack([(start - left)[long], length[long], period[long]], axis=1))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    sequence = np.searchsorted(bars, start, side="right") - 1
    return sequence, start - bars[sequence] - 1, length, period


def _repeating(text: np.ndarray, hashes: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches (first word, end) that hold all runs of texts; ``text`` has the text of each word."""
    window = (min_words + 1) // 2
    windows = run_hashes(hashes, window)
    group = text
    for _ in range(2):  # first within the text, then within the stretches that are left
        at = np.flatnonzero((group[:len(windows)] == group[window - 1:]) & (group[:len(windows)] >= 0))
        _, kind, times = np.unique(mix(windows[at] ^ mix(group[at].astype(np.uint64))), return_inverse=True, return_counts=True)
        at = at[times[kind] > 1]
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + window, -1)
        covered = np.cumsum(change)[:-1] > 0
        new = covered.copy()
        new[1:] &= ~covered[:-1] | (text[1:] != text[:-1])
        group = np.where(covered, np.cumsum(new), -1)
    starts = np.flatnonzero(new)
    yield from zip(starts.tolist(), (starts + np.bincount(group[covered])[1:]).tolist() if len(starts) else ())


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All periodic runs in the texts of ``docs`` (doc_id, text), and the texts without the repetitions.

    Words are runs without ASCII white space.  A run is a stretch of at least
    ``min_words`` words that repeats its first ``period`` words at least twice
    (the last time perhaps in part) and can't be extended.  Returns doc_id,
    n_words, runs (start, length, period; in words, in this order) and collapsed:
    the words that are in no run beyond its first period, joined by one space.
    Every row of ``docs`` gives one row, whatever its id; a null text has no words,
    and other columns are ignored.
    """
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, pieces = words(rows.column("text"))
                text, first = owners(counts), np.cumsum(counts) - counts
                stretches = list(_repeating(text, string_hashes(pieces), min_words))
                start = length = period = np.zeros(0, np.int64)
                if stretches:
                    inside = np.concatenate([np.arange(*stretch) for stretch in stretches])
                    numbers = pieces.take(pa.array(inside)).dictionary_encode().indices.to_numpy()
                    cuts = np.cumsum([end - begin for begin, end in stretches])[:-1]
                    which, start, length, period = runs(np.split(numbers, cuts), min_words)
                    start = start + np.array([begin for begin, _ in stretches])[which]
                change = np.zeros(len(pieces) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                keep = np.cumsum(change)[:-1] == 0
                left = np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(pieces))]
                kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), pieces.filter(pa.array(keep)))
                order = np.lexsort((period, start))
                start, length, period = start[order], length[order], period[order]
                owner = text[start]
                found = pa.StructArray.from_arrays([pa.array(start - first[owner]), pa.array(length), pa.array(period)],
                                                   ["start", "length", "period"])
                edges = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.record_batch([rows.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(edges), found),
                                       pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    prepare(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One line per text of :func:`find_runs`: how many runs it has, its longest one, and digests of all.

    The longest run is the first of equals, with the smaller period; its
    ``exponent_milli`` is a thousand times its length in periods, rounded down.
    A text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("shortness"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
                    F.col("longest.length").alias("length"), (-F.col("longest.shortness")).alias("period"),
                    F.expr("1000 * longest.length div -longest.shortness").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
