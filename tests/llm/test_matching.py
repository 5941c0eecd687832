"""Similarity joins, repeat removal and vector searches against brute force, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cdrscope.llm import anchors, near_duplicates, passages, suffixes, vantage, voronoi


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact and near copies, shared passages, repeats within a text, null and empty ones."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    found = [" ".join(draw.choices(words, k=draw.randint(0, 160))) for _ in range(60)]
    shared = " ".join(draw.choices(words, k=60))
    found += [f"{found[i]} {shared} {i}" for i in range(12)] + found[:6]
    for i in range(20, 40):
        near = found[i].split(" ")
        near[len(near) // 2] = "changed"
        found.append("  ".join(near))
    return found + ["again " * 90, None, "", " "]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, copies int")


def covered(texts, length):
    """Words of each text that lie in a run of ``length`` words that starts anywhere else."""
    split = [(t or "").split() for t in texts]
    times = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    return split, [{j for i in range(len(w) - length + 1) if times[tuple(w[i:i + length])] > 1
                    for j in range(i, i + length)} for w in split]


@pytest.mark.parametrize("block", [4096, 5])
def test_repeats_are_removed_everywhere(spark, texts, monkeypatch, block):
    monkeypatch.setattr(anchors, "BLOCK_ANCHORS", block)
    split, gone = covered(texts, 35)
    for row in passages.remove_repeats(table(spark, texts)).collect():
        own, out = split[row["doc_id"]], gone[row["doc_id"]]
        assert (row["n_words"], row["n_removed"]) == (len(own), len(out))
        assert row["kept"] == " ".join(w for i, w in enumerate(own) if i not in out)


def test_repeated_passages(spark, texts):
    found = {}
    for row in suffixes.repeated_passages(table(spark, texts)).collect():
        found.setdefault(row["doc_id"], set()).update(range(row["start_word"], row["start_word"] + row["n_words"]))
    assert found == {i: out for i, out in enumerate(covered(texts, 50)[1]) if out}


def test_repeats_that_end_in_a_common_line(spark):
    """Pairs share 55 words, of which the last 40 also end many other texts."""
    draw = random.Random(8)
    some = lambda count: " ".join(f"w{draw.randrange(5000)}" for _ in range(count))
    line = some(40)
    shared = [some(15) for _ in range(40)]
    found = [f"{some(30)} {start} {line} {some(9)}" for start in [*shared, *shared, *(some(15) for _ in range(400))]]
    rows = suffixes.repeated_passages(table(spark, found)).collect()
    assert sorted((row["doc_id"], row["start_word"], row["n_words"]) for row in rows) == [(i, 30, 55) for i in range(80)]


@pytest.mark.parametrize("block", [512, 4])
def test_similar_texts_are_linked(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(str.split, (t or "" for t in texts))]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    root = {i: i for i in links}
    for _ in links:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
    rows = near_duplicates.similarity_classes(table(spark, texts)).collect()
    assert sorted(map(tuple, rows)) == [(i, root[i], len(links[i])) for i in sorted(links)]


def test_one_of_each_class_stays_whatever_its_id(spark):
    rows = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "a b  c d e f"), (None, "m n o p q r"), (None, "s t u v w x"),
            (3, "s t u v w x"), (4, "y z"), (4, "y z"), (None, None), (None, None), (5, " "), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:2] + rows[3:4] + rows[5:7] + rows[8:])


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-9, 9, 6).astype(float).tolist()) for i in range(700)]
    rows[5:8] = [(5, rows[0][1]), (6, rows[0][1]), (7, [0.0] * 6)]
    odd = [(1000, None), (1010, [None] * 6), (1020, [float("nan")] * 6), (1030, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


def test_inner_product_search_is_exact(vectors):
    found = voronoi.top_scores(vectors[0], F.col("vec_id") % 10 == 0, k=5, pivots=9, group_queries=20)
    expected = []
    for i, query in vectors[1][::10]:
        scores = sorted((-int(np.dot(query, v)), j) for j, v in vectors[1] if j != i)[:5]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert voronoi.top_scores(vectors[0].limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_inner_product_search_with_repeated_query_rows(spark):
    rows = [(0, [9.0, 0.0])] * 8 + [(i, [float(-i), 0.0]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = voronoi.top_scores(vectors, F.col("vec_id") == 0, k=5, pivots=16)
    assert sorted(map(tuple, found.collect())) == [(0, i, i, -9 * i) for i in range(1, 6)]


def test_inner_product_search_keeps_vectors_of_every_length(spark):
    rows = [(n, [float(n % 7), 1.0]) for n in range(30)] + [(n, [1.0, float(n % 5), 2.0]) for n in range(30, 50)]
    found = voronoi.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=3, pivots=4)
    expected = []
    for i, query in rows[::10]:
        scores = sorted((-int(np.dot(query, v)), j) for j, v in rows if j != i and len(v) == len(query))[:3]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_vantage_trees_are_exact_at_factor_one(vectors):
    found = vantage.nearest(vectors[0], F.col("vec_id") % 10 == 0, k=4, relaxation=1.0, shard_vectors=300)
    usable, expected = [(i, np.array(v)) for i, v in vectors[1] if any(v)], []
    for i, query in usable:
        if i % 10 == 0:
            near = sorted((float(np.sqrt(((query - v) ** 2).sum())), j) for j, v in usable if j != i)[:4]
            expected += [(i, rank, j, pytest.approx(away)) for rank, (away, j) in enumerate(near, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vantage.nearest(vectors[0].limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    for operator in (passages.remove_repeats, suffixes.repeated_passages, near_duplicates.similarity_classes):
        assert operator(empty).count() == 0
