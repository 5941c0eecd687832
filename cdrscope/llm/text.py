"""Vectorised splitting and hashing of texts in Arrow batches.

The operators on texts run inside Arrow batches of Spark tasks.  These helpers
work on the UTF-8 buffer of a string column with numpy, so no Python object is
made for each word; only distinct pieces are ever handled one by one.  A null
text counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Tab, line feed, vertical tab, form feed, carriage return and space.
ASCII_BLANKS = b"\t\n\x0b\x0c\r "
# Work on this many bytes at a time: temporary arrays need up to 40 times that.
SLICE_BYTES = 1 << 20

# Strings beyond this length get a cryptographic digest: polynomials of long strings are easily made to collide.
LONG_BYTES = 128

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and the n + 1 offsets of its texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``limit`` bytes of text each.

    A single text beyond the limit makes a run of its own; no text is cut.
    """
    _, offsets = buffers(batch.column(column))
    pa.default_memory_pool().release_unused()
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def compress(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text on its own as compressed bytes, and its size in UTF-8; whole texts shrink more than shuffle blocks."""
    content, offsets = buffers(texts)
    codec = pa.Codec("zstd", compression_level=1)
    return pa.array([codec.compress(content[start:end], asbytes=True) for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())],
                    pa.binary()), np.diff(offsets)


def decompress(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of ``batch`` with their texts (columns text and size, see :func:`compress`), about ``limit`` bytes at a time."""
    codec, size = pa.Codec("zstd"), batch.column("size").to_numpy()
    start = 0
    while start < batch.num_rows:
        end = start + max(1, int(np.searchsorted(np.cumsum(size[start:]), limit, side="right")))
        rows = batch.slice(start, end - start)
        texts = [codec.decompress(packed, int(length), asbytes=True) if length else b""
                 for packed, length in zip(rows.column("text").to_pylist(), size[start:end])]
        yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
        start = end


def _blank_table(blanks: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(blanks, np.uint8)] = True
    return table


def chunks(texts: pa.Array, blanks: bytes = ASCII_BLANKS) -> tuple[np.ndarray, pa.Array]:
    """Cut every text before each run of blanks that follows a plain character.

    Returns the number of chunks of each text and all chunks; joined, they give
    the texts back.  "a  b c" becomes "a", "  b", " c".  A cut is left out where
    the character before the blanks might itself count as white space (the
    Unicode blocks up to U+3FFF outside the two-byte letters), so tokenizers
    that treat runs of white space as a unit see each run whole.
    """
    content, offsets = buffers(texts)
    blank = _blank_table(blanks)[content]
    start = np.zeros(len(content) + 1, bool)
    if len(content) > 1:
        before = content[:-1]
        plain = (before < 0x80) & (before > 0x20) & ~blank[:-1]
        wide = before >= 0x80
        plain[1:] |= wide[1:] & (content[:-2] >= 0xC3)
        plain[2:] |= wide[2:] & (content[1:-2] < 0xC0) & (content[:-3] >= 0xE4)
        start[1:-1] = blank[1:] & plain
    start[offsets] = True
    start[-1] = False
    at = np.flatnonzero(start)
    counts = np.searchsorted(at, offsets[1:]) - np.searchsorted(at, offsets[:-1])
    edges = np.append(at, len(content)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(edges),
                                              pa.py_buffer(np.ascontiguousarray(content)))
    return counts, pieces


def word_edges(content: np.ndarray, offsets: np.ndarray,
                blanks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without blanks, and their number per text."""
    solid = ~_blank_table(blanks)[content]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(content))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    counts = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
    return starts, ends, counts


def words(texts: pa.Array, blanks: bytes = ASCII_BLANKS) -> tuple[np.ndarray, pa.Array]:
    """The words (runs without blanks) of all texts, and their number per text."""
    content, offsets = buffers(texts)
    starts, ends, counts = word_edges(content, offsets, blanks)
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    solid = np.ascontiguousarray(content[~_blank_table(blanks)[content]])
    return counts, pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges),
                                                    pa.py_buffer(solid))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on every other."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(33)
    return values


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    if count:
        powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(np.ascontiguousarray(values), digest_size=8).digest(), "little")


def span_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # Bytes are scrambled first, so the polynomial's low bits aren't plain sums of low bits.
    scrambled = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))[content]
    scrambled *= _powers(_BASE, len(content))
    total = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(scrambled, out=total[1:])
    del scrambled
    hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(content) + 1)[starts]
                 + (ends - starts).astype(np.uint64))
    for at in np.flatnonzero(ends - starts > LONG_BYTES).tolist():
        hashes[at] = _digest(content[starts[at]:ends[at]])
    return hashes


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    if isinstance(strings, pa.DictionaryArray):
        return string_hashes(strings.dictionary)[strings.indices.to_numpy(zero_copy_only=False)]
    content, offsets = buffers(strings)
    return span_hashes(content, offsets[:-1], offsets[1:])


def word_hashes(texts: pa.Array, blanks: bytes = ASCII_BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and a 64-bit hash of every word.

    Equal words have equal hashes in every batch, task and run.
    """
    content, offsets = buffers(texts)
    starts, ends, counts = word_edges(content, offsets, blanks)
    return counts, span_hashes(content, starts, ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive values (none if there are fewer)."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=total[1:])
    result = (total[length:] - total[:-length]) * _powers(_INVERSE, len(hashes) + 1)[:len(hashes) - length + 1]
    return mix(result)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each (start, length), one after the other."""
    lengths = lengths.astype(np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts.astype(np.int64) - (ends - lengths), lengths) + np.arange(total)


def owners(counts: np.ndarray) -> np.ndarray:
    """For each of ``counts.sum()`` consecutive items, the text it belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def sequence_hashes(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A cryptographic 64-bit digest of each text's whole sequence of word hashes."""
    ends = np.cumsum(counts)
    return np.array([_digest(hashes[start:end]) for start, end in zip((ends - counts).tolist(), ends.tolist())], np.uint64)


def text_runs(counts: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words that lie within one text, and their first words."""
    runs = run_hashes(hashes, length)
    left = np.repeat(np.cumsum(counts), counts)[:len(runs)] - np.arange(len(runs))
    at = np.flatnonzero(left >= length)
    return runs[at], at
