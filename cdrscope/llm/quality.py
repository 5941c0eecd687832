"""A text quality classifier with learned subword vectors.

Words and their runs of 3 to 5 bytes are hashed to buckets with learned vectors.
The mean vector of a text goes through a softmax over the two labels.  Training
is stochastic gradient descent in numpy on a bounded sample of labelled texts;
scoring reads every text whole and looks each distinct word up once per worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.distinct import ValueTable
from cdrscope.llm.languages import held_out
from cdrscope.llm.tables import read
from cdrscope.llm.text import buffers, gather, mix, slices, word_hashes, words

BUCKETS = 1 << 17
DIMENSIONS = 8
RUNS = (3, 4, 5)
DITTO = "\u3003"
# At most this many labelled documents are fetched for training.
TRAINING_DOCUMENTS = 4000
GOOD_FROM = 0.3


def _tokens(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Words of all texts and their number per text; a word that repeats the one before is ``DITTO``.

    So texts that say any word over and over share a feature.
    """
    counts, pieces = words(texts)
    encoded = pieces.dictionary_encode()
    index = encoded.indices.to_numpy(zero_copy_only=False)
    again = np.zeros(len(index), bool)
    again[1:] = index[1:] == index[:-1]
    again[(np.cumsum(counts) - counts)[counts > 0]] = False
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([DITTO], pa.large_string())])
    return counts, pa.DictionaryArray.from_arrays(np.where(again, len(dictionary) - 1, index), dictionary)


def _features(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word: its own and those of its byte runs; the number per word."""
    marked = pa.array([f"<{piece}>" for piece in pieces.to_pylist()], pa.large_string())
    content, offsets = buffers(marked)
    _, own = word_hashes(marked)
    owner = np.repeat(np.arange(len(marked)), np.diff(offsets))
    found, owners = [own], [np.arange(len(marked))]
    value = np.zeros(len(content), np.uint64)
    for length in range(1, max(RUNS) + 1):
        rest = max(0, len(content) - length + 1)
        value = value[:rest] << np.uint64(8) | content[length - 1:length - 1 + rest]
        if length in RUNS:
            whole = np.flatnonzero(np.arange(rest) + length <= offsets[owner[:rest] + 1])
            found.append(mix(value[whole] + np.uint64(length << 56)))
            owners.append(owner[whole])
    order = np.argsort(np.concatenate(owners), kind="stable")
    buckets = (np.concatenate(found)[order] % np.uint64(BUCKETS)).astype(np.int64)
    return buckets, np.bincount(np.concatenate(owners), minlength=len(marked))


class QualityModel:
    """Subword vectors and the weights of the two labels."""

    def __init__(self, seed: int = 1):
        self._random = np.random.default_rng(seed)
        self._vectors = self._random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
        self._weights = np.zeros((DIMENSIONS, 2))
        self._bias = np.zeros(2)
        self._table: ValueTable | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_table": None, "_vectors": self._vectors.astype(np.float32)}

    def fit(self, texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, epochs: int = 3, rate: float = 0.5,
            batch_words: int = 4096) -> None:
        """Learn from texts with labels 0 and 1; without both labels only the bias is learned."""
        share = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
        self._bias = np.log(share)
        if len(set(labels.tolist())) < 2:
            return
        counts, encoded = _tokens(texts)
        # Word by word in blocks: the features of all words at once would need several times their size.
        parts = [_features(encoded.dictionary.slice(at, 16384)) for at in range(0, len(encoded.dictionary), 16384)]
        buckets, sizes = (np.concatenate(column).astype(np.int32) for column in zip(*parts))
        del parts
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        index = encoded.indices.to_numpy(zero_copy_only=False)
        ends = np.cumsum(counts)
        usable = np.flatnonzero(counts)
        if not len(usable):
            return
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            self._random.shuffle(usable)
            # Batches hold about as many words each, so long texts need no more memory than short ones.
            filled = np.cumsum(counts[usable]) // batch_words
            for rows in np.split(usable, np.flatnonzero(np.diff(filled)) + 1):
                own = index[gather(ends[rows] - counts[rows], counts[rows])]
                found = buckets[gather(starts[own], sizes[own])]
                each = np.add.reduceat(sizes[own], np.cumsum(counts[rows]) - counts[rows])
                mean = np.add.reduceat(self._vectors[found], np.cumsum(each) - each) / each[:, None]
                logits = mean @ self._weights + self._bias
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = np.eye(2)[labels[rows]] - error / error.sum(axis=1, keepdims=True)
                # A bucket moves by the errors of its texts, weighted by its share of each text's words.
                change = np.repeat(error @ self._weights.T * (64 / each[:, None]), each, axis=0)
                self._weights += step * mean.T @ error
                self._bias += step * error.mean(axis=0)
                for d in range(DIMENSIONS):
                    self._vectors[:, d] += step * np.bincount(found, change[:, d], BUCKETS)

    def _score_words(self, pieces: list[str]) -> np.ndarray:
        buckets, sizes = _features(pa.array(pieces, pa.large_string()))
        lift = self._vectors @ (self._weights[:, 1] - self._weights[:, 0])
        total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), lift[buckets], len(sizes))
        return np.stack([total, sizes], axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for every text; without words, its share in training."""
        if self._table is None:
            self._table = ValueTable(self._score_words)
        counts, pieces = _tokens(texts)
        values = self._table.rows(pieces)
        owner = np.repeat(np.arange(len(counts)), counts)
        lift, size = (np.bincount(owner, values[:, i], len(counts)) for i in (0, 1))
        return 1 / (1 + np.exp(-(lift / np.maximum(1, size) + self._bias[1] - self._bias[0])))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on ``documents`` labelled rows at most, the first by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); rows
    with a null or another label are left out.
    """
    chosen = (labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))
    # The sample has a fixed size, so broadcasting it is safe.
    # Texts stay in Arrow buffers, without a Python string for each.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna().toArrow()
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "text", "quality")])
    model = QualityModel()
    model.fit(rows.column("text"), rows.column("quality").to_numpy().astype(np.int64))
    return model


def score_quality(docs: DataFrame, model: QualityModel, good_from: float = GOOD_FROM) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (0 or 1) to ``docs``.

    Needs a ``text`` column; a null text or one without words gets the share of
    label 1 in training.  Columns named score or predicted are replaced, all
    others kept.  There is no shuffle.
    """
    kept = [name for name in docs.columns if name not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = shared.value
        for batch in batches:
            for rows in slices(batch, "text"):
                score = trained.score(rows.column("text"))
                yield pa.record_batch([*(rows.column(name) for name in kept), pa.array(score),
                                       pa.array((score >= good_from).astype(np.int32))],
                                      names=[*kept, "score", "predicted"])

    schema = docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*kept).mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of those that aren't held out."""
    docs = read(spark, tables_dir, "documents")
    model = train(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
