"""Phrases whose words occur together more often than apart, by prefix-free parsing.

A text is cut into pieces at punctuation and line ends, and each piece into
chunks that begin at words chosen by their own content.  Repeated passages are
thus cut alike wherever they stand, so the corpus shrinks to a dictionary of
distinct chunks and how often each occurs.  A chunk also holds the first words of
the next one; a phrase belongs to the chunk that owns its first word, so phrases
across a border are counted once.  Phrases are counted inside distinct chunks
only, each weighted by the chunk's frequency.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdrscope.llm.tables import prepare, read
from cdrscope.llm.text import buffers, gather, owners, slices, span_hashes, word_edges
from cdrscope.session import checkpoint_root

# One word in so many begins a chunk.
CHUNK_WORDS = 16
BLANKS = b"\t "
STOPS = b"\n\x0b\x0c\r!,.:;?"
UNKNOWN = "und"
# Phrases are counted in so many bytes of chunks at a time.
COUNTED_BYTES = 3 << 20
# Partitions of the phrase table for each one that Spark is set to, and shares of phrases in each, at least.
PARTS = 4
# With fewer shares than this, the rows that hold them would be longer than they need to be.
LEAST_SHARES = 4096
# Each language's best phrases are first chosen in so many parts.
RANKING_PARTS = 64

# Of a phrase's sorting key, the bits that come from its first two words; its share is made of the first 24.
HEAD_BITS = np.uint64(0xFFFFFFFFFF << 24)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPACE = np.uint8(ord(" "))


def _strings(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings that lie at ``starts`` in ``content``; they may overlap."""
    edges = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(content[gather(starts, lengths)]))


def _counted(columns: dict[str, pa.Array], number: str) -> pa.RecordBatch:
    """Equal rows as one, with the sum of column ``number``."""
    keys = [name for name in columns if name != number]
    summed = pa.table(columns).group_by(keys).aggregate([(number, "sum")]).rename_columns([*keys, number])
    return summed.select([*keys, number]).combine_chunks().to_batches()[0]


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` joined to about ``COUNTED_BYTES`` each, so that equal phrases meet before they are sent on."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(one.nbytes for one in held) >= COUNTED_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def parse(langs: pa.Array, texts: pa.Array, max_words: int) -> pa.RecordBatch | None:
    """The distinct chunks of ``texts``: lang, chunk, owned (words that belong to it) and n."""
    content, offsets = buffers(texts)
    content = _LOWER[content]
    starts, ends, counts = word_edges(content, offsets, BLANKS + STOPS)
    if not len(starts):
        return None
    stops = np.cumsum(np.isin(content, np.frombuffer(STOPS, np.uint8)))[starts]
    text = owners(counts)
    new_piece = np.ones(len(starts), bool)
    new_piece[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
    first = np.flatnonzero(new_piece | (span_hashes(content, starts, ends) % np.uint64(CHUNK_WORDS) == 0))
    after = np.append(first[1:], len(starts))
    pieces = np.append(np.flatnonzero(new_piece), len(starts))
    piece_end = pieces[np.searchsorted(pieces, first, side="right")]
    last = np.minimum(after + max_words - 1, piece_end) - 1

    # Words joined by one space each, whatever stood between them.
    lengths = ends - starts + 1
    at = np.cumsum(lengths) - lengths
    joined = np.append(content, _SPACE)[gather(starts, lengths)]
    joined[at + lengths - 1] = _SPACE
    chunks = _strings(joined, at[first], at[last] + lengths[last] - 1 - at[first])
    return _counted({"lang": langs.take(pa.array(text[first])), "chunk": chunks,
                     "owned": pa.array((after - first).astype(np.int32)), "n": pa.array(np.ones(len(first), np.int64))}, "n")


def chunk_phrases(chunks: pa.RecordBatch, max_words: int, shares: int) -> pa.RecordBatch:
    """Phrases of up to ``max_words`` words that start at the owned words of ``chunks``, weighted.

    Returns a row for each language and share of the phrases: lang, share, phrases
    (one a line) and times.  Phrases with the same first two words are neighbours
    there, so they compress well.  The empty phrase stands for every word; its count
    is the number of words.
    """
    content, offsets = buffers(chunks.column("chunk"))
    starts, ends, counts = word_edges(content, offsets, b" ")
    chunk = owners(counts)
    left = np.cumsum(counts)[chunk] - np.arange(len(starts))
    owned = chunks.column("owned").to_numpy()
    own = np.flatnonzero(counts[chunk] - left < owned[chunk])
    weights, langs = chunks.column("n").to_numpy(), chunks.column("lang")
    firsts = [own[left[own] >= words] for words in range(1, max_words + 1)]
    begin = np.concatenate([np.zeros(len(owned), np.int64), *(starts[at] for at in firsts)])
    length = np.concatenate([np.zeros(len(owned), np.int64),
                             *(ends[at + words] - starts[at] for words, at in enumerate(firsts))])
    head = np.concatenate([np.zeros(len(owned), np.int64),
                           *(ends[at + min(words, 1)] for words, at in enumerate(firsts))])
    source = np.concatenate([np.arange(len(owned)), *(chunk[at] for at in firsts)])
    n = weights[source]
    n[:len(owned)] *= owned
    spoken = langs.dictionary_encode()
    number = spoken.indices.to_numpy()[source]
    # One key sorts by share, by the first two words and by the phrase, as far as it matters here.
    head, whole = span_hashes(content, begin, head), span_hashes(content, begin, begin + length)
    order = np.lexsort(((head & HEAD_BITS) | (whole & ~HEAD_BITS), number))
    found, number, head = _strings(content, begin[order], length[order]), number[order], head[order]
    share = ((head >> np.uint64(40)) * np.uint64(shares) >> np.uint64(24)).astype(np.int32)

    new = np.ones(len(order), bool)
    new[1:] = pc.not_equal(found[1:], found[:-1]).to_numpy(zero_copy_only=False) | (np.diff(number) != 0)
    once = np.flatnonzero(new)
    n, number, share = np.add.reduceat(n[order], once), number[once], share[once]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(number) != 0) | (np.diff(share) != 0)]))
    edges = pa.array(np.append(first, len(once)), pa.int32())
    return pa.record_batch({
        "lang": spoken.dictionary.take(pa.array(number[first])), "share": pa.array(share[first]),
        "phrases": pc.binary_join(pa.ListArray.from_arrays(edges, found.take(pa.array(once))), pa.scalar("\n", pa.large_string())),
        "times": pa.ListArray.from_arrays(edges, pa.array(n))})


def phrase_counts(docs: DataFrame, max_words: int = 3) -> DataFrame:
    """How often each phrase of up to ``max_words`` words occurs in ``docs`` (lang, text): lang, phrase, n.

    Letters A-Z are lowered.  A null ``lang`` counts as "und" and a null text as
    empty; the phrase "" has the number of all words.
    """
    def parse_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = parse(rows.column("lang"), rows.column("text"), max_words)
                if found is not None:
                    yield found

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            for rows in slices(batch, "chunk", COUNTED_BYTES):
                yield chunk_phrases(rows, max_words, shares)

    spark = docs.sparkSession
    prepare(spark)
    # Most phrases of a corpus are rare, so their table is much longer than that of the texts.
    parts = PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = max(LEAST_SHARES, PARTS * parts)
    dictionary = (docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
                  .mapInArrow(parse_texts, "lang string, chunk string, owned int, n long")
                  .groupBy("lang", "chunk", "owned").agg(F.sum("n").alias("n")))
    shared = dictionary.mapInArrow(count, "lang string, share int, phrases string, times array<long>").repartition(parts, "share")
    return (shared.select("lang", "share", F.inline(F.arrays_zip(F.split("phrases", "\n", -1).alias("phrase"), F.col("times").alias("n"))))
            .groupBy("share", "lang", "phrase").agg(F.sum("n").alias("n")).drop("share"))


def _part(words: str, first: str, count: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {first}, {count}), ' ')")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, best: int = 2000,
                 covered_percent: int = 50) -> DataFrame:
    """The phrases of 2 to ``max_words`` words that hold together best, in each language of ``docs`` (lang, text).

    A phrase with ``a`` >= ``min_count`` occurrences is cut where its parts (``l``
    and ``r`` occurrences) explain it best; its score is floor(1,000,000 * a * a /
    (l * r)), computed exactly.  Phrases that lie in a longer one with at least
    ``covered_percent`` of their occurrences are left out.  Returns the first
    ``best`` of each language: lang, rank, phrase, a, l, r, n (all its words) and
    score.  Ties go to the more frequent phrase, then to the smaller one in byte
    order.  Null languages count as "und", repeated rows count each time, other
    columns are ignored, and texts without words or an empty table give no rows.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/phrase-counts-{uuid.uuid4().hex}"
    # No part of a candidate is rarer than the candidate itself, so rarer phrases are never looked up.
    phrase_counts(docs, max_words).where((F.col("n") >= min_count) | (F.col("phrase") == "")).write.parquet(path)
    counts = spark.read.parquet(path)
    candidates = (counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
                  .where("size > 1").withColumnRenamed("n", "a"))
    million = F.lit(1_000_000).cast("decimal(7,0)")
    a, left, right = (F.col(name).cast("decimal(15,0)") for name in "alr")
    cuts = (candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", _part("words", "1", "cut").alias("first"),
                    _part("words", "cut + 1", "size - cut").alias("rest"))
            .join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .withColumn("above", million * a * a).withColumn("below", left * right)
            .withColumn("score", F.expr("above div below")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.*"))
    covers = (candidates.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("count"))
              .select("lang", "a", "words", "count", F.explode(F.expr("sequence(1, size - count + 1)")).alias("start"))
              .groupBy("lang", _part("words", "start", "count").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = (kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
               .where(F.col("rank") <= best))
    totals = counts.where("phrase = ''").select("lang", "n")
    return (leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words in each language of all documents."""
    checkpoint_root(spark, tables_dir)
    return collocations(read(spark, tables_dir, "documents"))
