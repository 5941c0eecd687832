"""Collocations against a brute-force count of made-up texts."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import pyarrow as pa

from cdrscope.llm import phrases

# Made-up texts: repeated passages, blanks and stops of all kinds, nulls, letters beyond A-Z.
TEXTS = ([("en", "The old Mill by the river, the old mill!\nnew  york\tcity and New York")] * 12
         + [("en", "new york city hall. York city; new york " * 3), ("en", None), ("en", ""), (None, "a b a b a b " * 9),
            ("de", "Ärger im Büro im Büro " * 8), ("de", "É é x é é " * 11), ("und", "b a b"), ("fr", "seul"), ("fr", " .,;")]
         + [("en", " ".join(f"w{i * i % 7} w{i % 5}" for i in range(400)))])


def brute_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[start:start + size])] += 1
    return +counts


def brute_collocations(rows, max_words=3, min_count=10, best=2000):
    counts = brute_counts(rows, max_words)
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) > 1 and a >= min_count:
            cuts = [(10**6 * a * a // (left * right), k, left, right) for k in range(1, len(words))
                    for left, right in [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])])]]
            found.setdefault(lang, []).append((min(cuts), a, phrase))
    result = set()
    for lang, own in found.items():
        kept = [(-low[0], -a, phrase.encode(), low) for low, a, phrase in own
                if not any(f" {phrase} " in f" {other} " and other != phrase and 100 * n >= 50 * a for _, n, other in own)]
        for rank, (_, a, phrase, (score, _, left, right)) in enumerate(sorted(kept)[:best], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, counts[lang, ""], score))
    return result


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_collocations_equal_brute_force(spark, max_words):
    docs = spark.createDataFrame([(*row, "x", 1) for row in TEXTS], "lang string, text string, phrase string, n int").repartition(5)
    found = {tuple(row) for row in phrases.collocations(docs, max_words=max_words).collect()}
    assert found == brute_collocations(TEXTS, max_words) and found
    few = {tuple(row) for row in phrases.collocations(docs, max_words=max_words, best=2).collect()}
    assert few == {row for row in found if row[1] <= 2}


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab .\tB\né", max_size=200), max_size=5), st.integers(1, 4))
def test_chunks_hold_every_phrase_once(texts, max_words):
    parsed = phrases.parse(pa.array(["x"] * len(texts)), pa.array(texts, pa.string()), max_words)
    found = Counter()
    if parsed is not None:
        for row in phrases.chunk_phrases(parsed, max_words, 3).to_pylist():
            for phrase, times in zip(row["phrases"].split("\n"), row["times"], strict=True):
                found[row["lang"], phrase] += times
    assert found == brute_counts([("x", text) for text in texts], max_words)
