"""Periodic runs of made-up texts against a brute-force search."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cdrscope.llm import periodic


def brute_runs(words, min_words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, 2 * period) and not any(
                        smaller < period and a <= start and end <= a + length for a, length, smaller in found):
                    found.add((start, end - start, period))
                start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1, max_size=4), st.integers(1, 6))
def test_runs_equal_brute_force(sequences, min_words):
    which, start, length, period = periodic.runs([np.array(one) for one in sequences], min_words)
    found = sorted(zip(which.tolist(), start.tolist(), period.tolist(), length.tolist()))
    assert found == sorted((n, a, p, size) for n, one in enumerate(sequences) for a, size, p in brute_runs(one, min_words))


def made_up_texts():
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "one", "a " * 12, "a " * 11, "x y " * 40 + "z " * 30, "same line\n" * 9, "same line\n" * 9]
    for number in range(150):
        size, letters = int(random.integers(1, 120)), int(random.integers(1, 5))
        words = [f"w{x}" for x in random.integers(0, letters, size)]
        texts.append("  ".join(words + words[:size // 2] * int(number % 4) + [f"{x}" for x in range(number)]))
    fibonacci = ["a", "a b"]
    for _ in range(12):
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    return texts + fibonacci[-1:]


def test_texts_are_searched_whole(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = periodic.find_runs(docs)
    rows = {row["doc_id"]: row for row in found.collect()}
    reports = {row["doc_id"]: row for row in periodic.run_report(found).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words, 12)
        row, report = rows[doc_id], reports[doc_id]
        assert [tuple(run) for run in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["collapsed"] == collapse(words, runs)
        longest = min(((-length, start, period) for start, length, period in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], -1000 * longest[0] // longest[2]) if longest else (None,) * 4
        assert (report["start"], report["length"], report["period"], report["exponent_milli"]) == expected
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert report["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert report["collapsed_sha256"] == hashlib.sha256(row["collapsed"].encode()).hexdigest()


def test_no_texts_have_no_runs(spark):
    assert periodic.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
