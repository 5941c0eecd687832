"""Languages of texts, word by word.

Training counts, per language, hashed runs of four bytes and the scripts of the
letters in all labelled texts.  A word can only belong to languages that use its
script; among them its byte runs score it.  A Viterbi path over the words of a
text, which pays a penalty for each change of language, labels spans, so texts
in several languages get one label per span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.distinct import ValueTable
from cdrscope.llm.tables import read
from cdrscope.llm.text import ASCII_BLANKS, buffers, slices, words

UNKNOWN = "und"
RUN_LENGTH = 4
BUCKETS = 1 << 16
SWITCH_PENALTY = 6.0
# A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.001
# First code point after each range, and the range's script; 0 marks no letters.
SCRIPT_RANGES = (
    (0x41, 0), (0x5B, 1), (0x61, 0), (0x7B, 1), (0xC0, 0), (0xD7, 1), (0xD8, 0), (0xF7, 1), (0xF8, 0),
    (0x250, 1), (0x370, 0), (0x400, 2), (0x530, 3), (0x531, 0), (0x590, 4), (0x5D0, 0), (0x600, 5),
    (0x620, 0), (0x780, 6), (0x900, 0), (0x980, 7), (0xA00, 8), (0xE00, 9), (0xE80, 10), (0x10A0, 0),
    (0x1100, 11), (0x1200, 12), (0x1E00, 0), (0x1F00, 1), (0x2000, 2), (0x3040, 0), (0x30A0, 13),
    (0x3100, 13), (0x3400, 0), (0xA000, 14), (0xAC00, 0), (0xD7A4, 12), (0x110000, 0))
SCRIPTS = 15
OTHER_SCRIPT = SCRIPTS
_ENDS = np.array([end for end, _ in SCRIPT_RANGES])
_SCRIPT = np.array([script for _, script in SCRIPT_RANGES])


def _scripts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The script of every character (0: no letter of a listed script), and the text it is in."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (_SCRIPT[np.searchsorted(_ENDS, points, side="right")],
            np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts))))


def _run_buckets(content: np.ndarray) -> np.ndarray:
    """The hash bucket of the byte run at each position of ``content``."""
    runs = np.zeros(max(0, len(content) - RUN_LENGTH + 1), np.uint32)
    for step in range(RUN_LENGTH):
        runs = runs << np.uint32(8) | content[step:step + len(runs)]
    runs *= np.uint32(2654435761)
    return runs >> np.uint32(16)


def _framed(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Byte runs of " word " for each word, and the word that each run is in."""
    content, offsets = buffers(pa.array([f" {piece} " for piece in pieces], pa.large_string()))
    runs = _run_buckets(content)
    owner = np.repeat(np.arange(len(pieces)), np.diff(offsets))[:len(runs)]
    whole = np.arange(len(runs)) + RUN_LENGTH <= offsets[owner + 1]
    return runs[whole], owner[whole]


class LanguageModel:
    """Scores words by language and finds the best path of languages through texts."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float = SWITCH_PENALTY):
        self.languages = languages
        runs, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
        self._log = np.log(runs / runs.sum(axis=1, keepdims=True)).T.astype(np.float32)
        self._uses = (scripts > SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T
        self._penalty = np.float32(penalty)
        self._table = ValueTable(self._score)

    def _score(self, pieces: list[str]) -> np.ndarray:
        """For each word: one score per language, and whether it has a letter."""
        width = len(self.languages)
        scores = np.zeros((len(pieces), width + 1), np.float32)
        if not pieces:
            return scores
        runs, owner = _framed(pieces)
        for language in range(width):
            scores[:, language] = np.bincount(owner, self._log[runs, language], len(pieces))
        scripts, within = _scripts(pieces)
        letters = np.zeros((len(pieces), SCRIPTS + 1), np.int64)
        np.add.at(letters, (within, scripts), 1)
        script = letters[:, 1:].argmax(axis=1) + 1
        lettered = letters[:, 1:].any(axis=1)
        for at in np.flatnonzero(~lettered):
            if any(map(str.isalpha, pieces[at])):
                lettered[at], script[at] = True, OTHER_SCRIPT
        fits = self._uses[script]
        scores[:, :-1] -= scores[:, :-1].max(axis=1, keepdims=True)
        scores[:, :-1] = np.where(fits, scores[:, :-1], np.float32(-50))
        scores[~lettered | ~fits.any(axis=1), :-1] = 0
        scores[:, -1] = lettered
        return scores

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, the language of every word, and which words have letters."""
        counts, pieces = words(texts, ASCII_BLANKS)
        values = self._table.rows(pieces)
        return counts, best_paths(counts, values[:, :-1], self._penalty), values[:, -1] > 0


def best_paths(counts: np.ndarray, scores: np.ndarray, penalty: float, block: int = 64) -> np.ndarray:
    """For each step of sequences with ``counts`` steps, its state on the best-scoring path.

    A path earns ``scores[step, state]`` and pays ``penalty`` for each change of
    state.  Ties keep the state, then take the smaller one.  Sequences are cut
    into blocks; all blocks advance together, once for each state that might
    precede them, so the number of numpy steps is ``block`` plus the number of
    blocks of the longest sequence.
    """
    states = scores.shape[1]
    per = -(-counts // block)
    total = int(per.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(per) - per
    steps = np.arange(len(scores)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(first, counts) * block + steps
    padded = np.zeros((total * block, states), np.float32)
    padded[place] = scores
    padded = padded.reshape(total, block, states)
    # gain[b, i, j]: best score within block b for paths that come from state i and end in j.
    gain = np.where(np.eye(states, dtype=bool), 0, -penalty).astype(np.float32) + np.zeros((total, 1, 1), np.float32)
    came = np.zeros((total, block, states), np.int8)
    gain += padded[:, None, 0]
    for step in range(1, block):
        gain = np.maximum(gain, gain.max(axis=2, keepdims=True) - penalty) + padded[:, None, step]
    # entry[b, i]: best score of paths that are in state i just before block b.
    entry = np.zeros((total, states), np.float32)
    final = np.zeros((len(counts), states), np.float32)
    for number in range(int(per.max())):
        alive = np.flatnonzero(per > number)
        at = first[alive] + number
        out = (entry[at][:, :, None] + gain[at]).max(axis=1)
        out -= out.max(axis=1, keepdims=True)
        more = per[alive] > number + 1
        entry[at[more] + 1] = out[more]
        final[alive] = out
    here, own = entry, np.arange(states, dtype=np.int8)
    for step in range(block):
        best = here.argmax(axis=1)
        top = np.take_along_axis(here, best[:, None], axis=1) - penalty
        came[:, step] = np.where(here >= top, own, best[:, None])
        here = np.maximum(here, top) + padded[:, step]
    # before[b, j]: state just before block b on the best path that ends it in state j.
    rows = np.arange(total)
    trace = np.empty((block, total, states), np.int8)
    before = np.tile(own, (total, 1))
    for step in range(block - 1, -1, -1):
        trace[step] = before
        before = np.take_along_axis(came[:, step], before.astype(np.int64), axis=1)
    ended = np.zeros(total, np.int64)
    state = final.argmax(axis=1)
    for number in range(int(per.max()) - 1, -1, -1):
        alive = np.flatnonzero(per > number)
        at = first[alive] + number
        ended[at] = state[alive]
        state[alive] = before[at, state[alive]]
    path = trace[:, rows, ended].T.reshape(-1)
    return path[place].astype(np.int64)


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) in which both are given.

    Each task adds up its own counts and sends one row per language and used
    bucket, so what reaches the driver is bounded by languages times buckets.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch, "text"):
                languages = rows.column("lang").dictionary_encode()
                numbers = languages.indices.to_numpy(zero_copy_only=False)
                for number, language in enumerate(languages.dictionary.to_pylist()):
                    texts = rows.column("text").filter(pa.array(numbers == number))
                    counts = found.setdefault(language, np.zeros(BUCKETS + SCRIPTS + 1, np.int64))
                    content, _ = buffers(texts)
                    blank = np.isin(content, np.frombuffer(ASCII_BLANKS, np.uint8))
                    counts[:BUCKETS] += np.bincount(
                        _run_buckets(np.where(blank, np.uint8(32), content)), minlength=BUCKETS)
                    scripts, _ = _scripts(texts.to_pylist())
                    counts[BUCKETS:] += np.append(0, np.bincount(scripts, minlength=SCRIPTS)[1:SCRIPTS].tolist() + [0])
        for language, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([language] * len(used), pa.string()),
                                   "bucket": pa.array(used), "n": pa.array(counts[used])})

    rows = (docs.select("text", "lang").dropna()
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + SCRIPTS + 1))
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["n"]
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and lang_spans to ``docs``, which needs a ``text`` column.

    lang_pred is the language of most words with letters (``und`` if there is
    none, or the text is null), score the share of these words that have it, and
    lang_spans counts the spans of one language.  Columns of these names are
    replaced; all others are kept, in their order.  There is no shuffle.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "lang_spans": pa.int64()}
    kept = [name for name in docs.columns if name not in added]
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, trained = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for rows in slices(batch, "text"):
                counts, path, lettered = trained.label(rows.column("text")) if languages else (
                    np.zeros(rows.num_rows, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
                owner = np.repeat(np.arange(len(counts)), counts)[lettered]
                path = path[lettered]
                votes = np.zeros((len(counts), len(languages) + 1), np.int64)
                np.add.at(votes, (owner, path), 1)
                total = votes.sum(axis=1)
                best = np.where(total > 0, votes.argmax(axis=1), len(languages))
                new = np.ones(len(path), bool)
                new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
                yield pa.record_batch(
                    [*(rows.column(name) for name in kept), pa.array(names[best], pa.string()),
                     pa.array(votes.max(axis=1) / np.maximum(1, total)),
                     pa.array(np.bincount(owner[new], minlength=len(counts)))],
                    names=[*kept, *added])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("lang_spans", "long")
    return docs.select(*kept).mapInArrow(run, schema)


def held_out() -> Column:
    """Every fifth document by the crc32 of its id; no model learns from these."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_spans")
