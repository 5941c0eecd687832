"""SentencePiece vocabularies of the merge type: encoding and decoding.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they would make, the leftmost first among equals, and joins the best pair
until none is in the vocabulary.  Characters without a piece become their UTF-8
bytes.  Every distinct piece of text that a worker encodes, and every text that it
decodes, is compared with the ``sentencepiece`` library, one call each per Arrow
batch; a difference is an error.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cdrscope.llm.distinct import TokenTable
from cdrscope.llm.tables import read
from cdrscope.llm.text import chunks, gather, slices
from cdrscope.llm.tokenizing import vocabulary

SPACE = "▁"


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class MergeVocabulary:
    """A merge-type vocabulary with byte fallback, from the content of its model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self._library = library = SentencePieceProcessor(model_proto=model)
        if library.normalize("  Aé\tb ") != f"{SPACE * 3}Aé\tb{SPACE}":
            raise ValueError("only vocabularies that leave texts as they are, but for spaces, are supported")
        size = library.get_piece_size()
        self.begin_id, self.end_id = library.bos_id(), library.eos_id()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        self._bytes = {int(names[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        if len(self._bytes) < 256 or any(map(library.is_unused, range(size))):
            raise ValueError("only vocabularies with a piece for every byte and no unused pieces are supported")
        self._pieces = {names[i]: (-library.get_score(i), i) for i in range(size)
                        if not special[i] and not library.is_byte(i)}
        if any(SPACE in name.lstrip(SPACE) for name in self._pieces):
            raise ValueError("pieces that span words are not supported")
        content = [b"" if special[i] else bytes([int(names[i][3:5], 16)]) if library.is_byte(i)
                   else names[i].replace(SPACE, " ").encode() for i in range(size)]
        content[library.unk_id()] = " ⁇ ".encode()
        self._special = np.array(special)
        self._opens = np.array([name in self._pieces and name[0] == SPACE for name in names])
        self._lengths = np.array([len(x) for x in content])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._content = np.frombuffer(b"".join(content), np.uint8)
        self._table = TokenTable(self._encode_new)

    def merge(self, text: str) -> list[int]:
        """Ids of ``text``, whose spaces are already ``SPACE`` characters."""
        pieces = self._pieces
        if text in pieces and len(text) == 1:
            return [pieces[text][1]]
        symbols: list[str] = list(text)
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        agenda = []
        for left in range(count - 1):
            found = pieces.get(symbols[left] + symbols[left + 1])
            if found:
                agenda.append((found[0], left, left + 1, 2))
        heapify(agenda)
        while agenda:
            _, left, right, length = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            following = after[left] = after[right]
            if following < count:
                before[following] = left
                found = pieces.get(symbols[left] + symbols[following])
                if found:
                    heappush(agenda, (found[0], left, following, length + len(symbols[following])))
            previous = before[left]
            if previous >= 0:
                found = pieces.get(symbols[previous] + symbols[left])
                if found:
                    heappush(agenda, (found[0], previous, left, length + len(symbols[previous])))
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                found = pieces.get(symbol)
                if found:
                    ids.append(found[1])
                else:
                    ids.extend(self._bytes[byte] for byte in symbol.encode())
        return ids

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        encoded = [self.merge(piece.replace(" ", SPACE)) for piece in pieces]
        # The library puts the first space before a text itself, and nothing into an empty one.
        known = [i for i, piece in enumerate(pieces) if len(piece) > 1]
        expected = self._library.encode([pieces[i][1:] for i in known], num_threads=1)
        for i, ids in zip(known, expected):
            if ids != encoded[i]:
                raise AssertionError(f"{pieces[i]!r} gives {encoded[i]}, not the library's {ids}")
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with begin and end ids, and the n + 1 offsets of the texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        first = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
        counts, pieces = chunks(pc.binary_join_element_wise(first, texts, pa.scalar("", pa.large_string())), b" ")
        ids, offsets = self._table.encode(counts, pieces)
        at = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
        return (np.insert(ids, at, np.tile([self.begin_id, self.end_id], len(texts)).astype(np.uint32)),
                offsets + 2 * np.arange(len(offsets)))

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of ``ids`` without the space that stands before every text.

        Each byte that isn't part of valid UTF-8 becomes U+FFFD.
        """
        ids = np.asarray(ids, np.int64)
        content = [self._content[gather(self._starts[run], self._lengths[run])].tobytes()
                   for run in np.split(ids, np.flatnonzero(self._special[ids]))]
        text = "".join(run.decode("utf-8", "replace-each-byte") for run in content)
        shown = np.flatnonzero(self._lengths[ids])
        return text[1:] if len(shown) and self._opens[ids[shown[0]]] else text

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of ``ids``, cut at the n + 1 ``offsets``, as the library decodes them too."""
        parts = [ids[start:end] for start, end in zip(offsets[:-1], offsets[1:])]
        decoded = [self.decode(part) for part in parts]
        expected = self._library.decode([part.tolist() for part in parts], num_threads=1) if parts else []
        for part, text, other in zip(parts, decoded, expected, strict=True):
            if text != other:
                raise AssertionError(f"{part[:20].tolist()}... gives {text[:80]!r}, not the library's {other[:80]!r}")
        return decoded


@functools.lru_cache(maxsize=2)
def merge_vocabulary(model: bytes) -> MergeVocabulary:
    return MergeVocabulary(model)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode the texts of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8) and the ids
    themselves.  A null text counts as empty and gives the begin and end ids
    only.  Rows are independent: repeated rows give equal results, other columns
    are ignored, and there is no shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_ = merge_vocabulary(shared.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, offsets = vocabulary_.encode(rows.column("text"))
                hashes = [hashlib.sha256(ids[start:end].astype("<u4")).hexdigest()
                          for start, end in zip(offsets[:-1], offsets[1:])]
                decoded = [hashlib.sha256(text.encode()).hexdigest() for text in vocabulary_.decode_all(ids, offsets)]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(offsets)),
                    "ids_sha256": pa.array(hashes, pa.string()),
                    "decoded_sha256": pa.array(decoded, pa.string()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                    pa.array(ids.astype(np.int32)))})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' ids and of the texts decoded from them."""
    encoded = encode_and_decode(read(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))
    return encoded.drop("ids")
