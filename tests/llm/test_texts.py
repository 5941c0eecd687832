"""Token files, SentencePiece coding, packing, languages and quality on small made-up texts."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cdrscope.llm import (languages, merges, near_duplicates, packing, passages, quality, suffixes, text, token_files,
                          tokenizing)
from cdrscope.llm.tokenizing import vocabulary

# Made-up texts with nulls, blanks of all kinds, letters of several scripts and special tokens' strings.
ODD = [None, "", " ", "a  b", "\n\t x", "été la  fin ", "日本 語　 x", "<s> <|endoftext|>", "x" * 5000,
       "same text", "same text", "😀 \x1c\x85 ▁ ok", "it's 12 o'clock " * 300]


def colliding(one, other, size=2048):
    """Two sequences whose polynomial hashes modulo a power of two are equal, whatever the base."""
    ones = [bin(n).count("1") % 2 for n in range(size)]
    return [(one, other)[n] for n in ones], [(other, one)[n] for n in ones]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, n_words string")


def test_chunks_and_words_match_regular_expressions():
    texts = [t or "" for t in ODD]
    counts, pieces = text.chunks(pa.array(ODD))
    assert "".join(pieces.to_pylist()) == "".join(texts) and len(counts) == len(ODD)
    counts, found = text.words(pa.array(ODD))
    expected = [re.findall("[^\x20\x09-\x0D]+", t) for t in texts]
    assert found.to_pylist() == [w for ws in expected for w in ws] and counts.tolist() == list(map(len, expected))


def test_token_files_hold_every_document_in_order(spark, scratch_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_files.write_token_files(table(spark, ODD), scratch_dir, vocabulary("byte_bpe_50k.json"), sequence_length=16)
    start = 0
    for row in sorted(token_files.read_token_files(spark, scratch_dir).collect(), key=lambda row: row["doc_id"]):
        ids = tokenizer.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    name = next(n for n in os.listdir(scratch_dir) if n.endswith("tokens.arrow"))
    assert pa.ipc.open_file(os.path.join(scratch_dir, name)).schema.field("ids").type == pa.list_(pa.uint16(), 16)


def test_crafted_texts_are_told_apart(spark):
    words = ["".join(sequence) for sequence in colliding("a", "b")]
    assert len(set(text.string_hashes(pa.array(words)).tolist())) == 2
    answers = [" ".join(f"w{n} {word}" for n, word in enumerate(sequence)) for sequence in colliding("yes", "no")]
    docs = table(spark, [*words, *answers])
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, offsets = tokenizing.encode_texts(vocabulary("byte_bpe_50k.json"), pa.array(words), 0)
    for at, word in enumerate(words):
        assert ids[offsets[at]:offsets[at + 1]].tolist() == library.encode(word, add_special_tokens=False).ids + [0]
    own = merges.MergeVocabulary(vocabulary("piece_bpe_32k.model"))
    assert own.decode_all(*own.encode(pa.array(words))) == words
    assert {row["n_removed"] for row in passages.remove_repeats(docs).collect()} == {0}
    assert suffixes.repeated_passages(docs).collect() == []
    assert {row["n_links"] for row in near_duplicates.similarity_classes(docs).collect()} == {0}


def test_merges_equal_the_library():
    from sentencepiece import SentencePieceProcessor
    model = vocabulary("piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_proto=model), merges.MergeVocabulary(model)
    ids, offsets = own.encode(pa.array(ODD))
    for at, plain in enumerate(t or "" for t in ODD):
        expected = library.encode(plain, add_bos=True, add_eos=True)
        assert ids[offsets[at]:offsets[at + 1]].tolist() == expected
        assert own.decode(expected) == library.decode(expected)
    for row in np.random.default_rng(3).integers(0, 400, (300, 6)).tolist():
        assert own.decode(row) == library.decode(row)


def test_a_text_decoded_unlike_the_library_is_an_error(monkeypatch):
    own = merges.MergeVocabulary(vocabulary("piece_bpe_32k.model"))
    ids, offsets = own.encode(pa.array(ODD))
    assert len(own.decode_all(ids, offsets)) == len(ODD)
    monkeypatch.setattr(own, "decode", lambda ids: "other")
    with pytest.raises(AssertionError, match="library"):
        own.decode_all(ids, offsets)


def test_packing_places_every_token_once(spark):
    rows = packing.pack_documents(table(spark, ODD * 3), vocabulary("word_bpe_49k.json")).toPandas()
    for _, own in rows.groupby("doc_id"):
        own = own.sort_values("start")
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, own in rows.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= own["window"].iloc[0]


def test_best_paths_are_optimal():
    random = np.random.default_rng(1)
    counts = np.array([0, 1, 64, 65, 200, 3])
    scores = -random.random((counts.sum(), 3)).astype(np.float32) * 4
    path, start = languages.best_paths(counts, scores, 2.0), 0
    for count in counts:
        own, best = scores[start:start + count], np.zeros(3)
        for step, row in enumerate(own):
            best = (np.maximum(best, best.max() - 2.0) if step else best) + row
        steps = path[start:start + count]
        value = own[np.arange(count), steps].sum() - 2.0 * (np.diff(steps) != 0).sum()
        assert not count or value == pytest.approx(best.max(), abs=1e-3)
        start += count


def test_languages_of_mixed_and_odd_texts(spark):
    samples = {"en": "the cat and the dog were in the house with the children", "ru": "кошка и собака были в доме с детьми",
               "de": "der hund und die katze waren mit den kindern in dem haus"}
    rows = [(t, lang) for lang, t in samples.items() for _ in range(5)] + [(None, "en"), ("x", None)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = [samples["en"], samples["ru"], f"{samples['de']} {samples['ru']}", None, "", "12 !", "語"]
    found = {r["doc_id"]: r for r in languages.identify(table(spark, asked), model).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 3, 4, 5)] == ["en", "ru", "und", "und", "und"]
    assert found[2]["lang_spans"] == 2 and found[0]["n_words"] == "x"
    nothing = languages.train(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in languages.identify(table(spark, asked), nothing).collect()} == {"und"}


def test_quality_learns_from_labels(spark):
    good, bad = "a calm sentence about number {}", "BUY!! NOW!! {} CHEAP!!"
    texts = [(good if i % 2 else bad).format(i) for i in range(200)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(121, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert len(found) == 202 and all(found[i]["predicted"] == i % 2 for i in range(130, 200))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_quality_is_learned_from_4000_labels(spark, monkeypatch):
    used = []
    monkeypatch.setattr(quality.QualityModel, "fit", lambda self, texts, labels: used.append((len(texts), len(labels))))
    rows = spark.range(4100).selectExpr("id doc_id", "'some text' text", "cast(id % 2 as int) quality")
    quality.train(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert used == [(4000, 4000)]
