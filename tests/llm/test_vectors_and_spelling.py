"""Whitening, neighbour search and spelling variants against plain restatements of their rules, on small made-up rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import neighbour_graph, spelling_variants, whitening

VECTORS = "vec_id long, embedding array<double>, asks string, shard string, vector string"


def vectors(count: int, dims: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dims)) * np.linspace(3, 1, dims) + 50


def unusable(dims: int) -> list[tuple]:
    fine = [1.0] * (dims - 1)
    return [(-1, None), (-2, []), (-3, [*fine, None]), (-4, [*fine, float("nan")]), (-5, [*fine, float("inf")])]


def table(spark, rows, name="embedding"):
    """Columns of other names clash with names that the operators use."""
    df = spark.createDataFrame([(i, v, "x", "x", "x") for i, v in rows], VECTORS)
    return df if name == "embedding" else df.drop("vector").withColumnRenamed("embedding", name)


def edit_distance_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if edit_distance_one(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def words_of_few_syllables(seed: int, count: int) -> dict[str, int]:
    rng = np.random.default_rng(seed)
    out = {}
    while len(out) < count:
        word = "".join(rng.choice(["ber", "ge", "an", "el", "st", "é", "on"], rng.integers(3, 9)))
        if len(word) >= 6:
            out[word] = int(5 ** rng.integers(1, 7) + rng.integers(0, 3))
    return out


@pytest.mark.parametrize("common", [2, 100])
def test_variants_match_brute_force(spark, monkeypatch, common):
    """With few words, a low bound makes grams grow as they do in a large vocabulary; small buckets split the lists."""
    monkeypatch.setattr(spelling_variants, "COMMON", common)
    monkeypatch.setattr(spelling_variants, "BUCKET_ROWS", 3000)
    counts = words_of_few_syllables(1, 700) | {"x" * 900: 40, "x" * 899: 5, "x" * 450 + "y" + "x" * 449: 7, "abcdef": 5,
                                               "abcdeg": 25, "abcdfg": 125, "abcdfgh": 125}
    rows = [(w, n, "z") for w, n in counts.items()]
    words = spark.createDataFrame([*rows, rows[0], (None, 9, "z"), ("short", 99, "z"), ("uncounted", None, "z")],
                                  "word string, n long, form string")
    got = spelling_variants.group_variants(words).collect()
    assert {r.word: tuple(r)[1:] for r in got} == {
        w: (form, root, n, near, form_n) for w, (form, root, n, near, form_n) in plain_variants(counts).items()}
    assert len(got) == len(counts)


def test_vocabulary_counts_whole_runs(spark):
    texts = ["Straße ÉTUDES études x2abcdefg", None, "", "abcdefg-abcdefg " * 3000, "ABCDEFG", "łabcdefg 漢字abcdefg"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 5)
    got = {r.word: r.n for r in spelling_variants.vocabulary(docs, least=1).collect()}
    assert got == dict(expected)


def test_no_words_give_no_groups(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_whitening_matches_direct_computation(spark):
    points = vectors(400, 12)
    points[7] = points[9]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    other_length = [(-9, [1.0, 2.0])]
    whitened, model = whitening.whiten(table(spark, rows + unusable(12) + other_length, "vector"), 5)
    assert model.n == 400 and model.identity_error < 1e-9
    values, turn = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = (points - points.mean(axis=0)) @ turn[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = {r.vec_id: r.whitened for r in whitened.collect()}
    assert set(got) == set(range(400))
    own = np.array([got[i] for i in range(400)])
    assert np.allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(model.variances, values[::-1][:5]) and model.total_variance == pytest.approx(values.sum())


def test_components_of_a_flat_spectrum_are_certified():
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = np.sort(rng.uniform(0.9, 1, 200))[::-1]
    matrix = turn * values @ turn.T
    passes = []
    found, variances, _ = whitening.leading_components(lambda block: passes.append(1) or matrix @ block, 200, 4)
    assert np.allclose(variances, values[:4]) and np.abs(np.abs((found * turn[:, :4]).sum(axis=0)) - 1).max() < 1e-9
    assert len(passes) < 150


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_whitening_without_spread_keeps_no_row(spark, rows):
    whitened, model = whitening.whiten(table(spark, rows, "vector"))
    assert model is None and whitened.count() == 0 and "whitened" in whitened.columns


def test_directions_without_spread_are_left_out(spark):
    flat = [(i, [float(i), float(2 * i), 5.0]) for i in range(20)]
    whitened, model = whitening.whiten(table(spark, flat, "vector"))
    assert len(model.variances) == 1 and {len(r.whitened) for r in whitened.collect()} == {1}


@pytest.mark.parametrize("shards", [1, 4])
def test_near_vectors_match_brute_force(spark, monkeypatch, shards):
    """So few points that a search sees them all: the result is exact, with copies, ties and every shard."""
    monkeypatch.setattr(neighbour_graph, "n_shards", lambda rows, dims: shards)
    points = np.round(vectors(300, 6) - 50, 1)
    points[50:90] = points[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points)]
    odd = [*unusable(6), (-6, [0.0] * 6), (None, rows[0][1]), rows[5], (400, [1.0, 2.0])]
    got = neighbour_graph.near_vectors(table(spark, rows + odd), F.col("vec_id") % 20 == 0, 10).collect()
    expected = set()
    for q in range(0, 300, 20):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(300), far)) if i != q][:10]
        expected |= {(q, k + 1, int(i), float(far[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_graph_finds_most_neighbours():
    points = vectors(3000, 32, seed=8).astype(np.float32)
    graph = neighbour_graph.Graph(points)
    found = graph.nearest(points[:100])[:, :10]
    far = ((points[:100, None] - points) ** 2).sum(axis=2)
    true = np.argsort(far, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) > 0.95


def test_search_of_an_empty_table(spark):
    assert neighbour_graph.near_vectors(table(spark, []), F.col("vec_id") == 0).count() == 0


def test_pairs_of_equal_values(monkeypatch):
    monkeypatch.setattr(spelling_variants, "PAIRS_TOGETHER", 5)
    values = np.array([1, 2, 2, 2, 3, 5, 5, 5, 5, 5])
    got = [p for a, b in spelling_variants.pairs(values) for p in zip(a.tolist(), b.tolist())]
    assert sorted(got) == [(i, j) for i, j in itertools.combinations(range(10), 2) if values[i] == values[j]]
