import numpy as np

from fleetstream.llm.vector_search import search_block, top_inner_products


def _expected(ids, vectors, queries, k):
    scores = (vectors @ vectors.T).astype(int)
    return {(ids[q], rank + 1, i, -s) for q in queries
            for rank, (s, i) in enumerate(sorted((-scores[q, j], ids[j]) for j in range(len(ids)) if ids[j] != ids[q])[:k])}


def test_search_is_exact_with_ties_and_copies(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (300, 6)).astype(float)
    vectors[100:180] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (None, [1.0] * 6), (1001, [2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_inner_products(df, "vec_id % 20 = 0", k=7).collect()}
    assert got == _expected(list(range(300)), vectors, range(0, 300, 20), 7)
    assert top_inner_products(df.limit(0), "vec_id % 20 = 0").count() == 0


def test_clustered_vectors_are_mostly_left_out():
    rng = np.random.default_rng(1)
    centers = rng.integers(-60, 60, (40, 16))
    vectors = (centers[rng.integers(0, 40, 2000)] + rng.integers(-2, 3, (2000, 16))).astype(float)
    ids = np.arange(2000)
    *found, computed = search_block(ids[:200], vectors[:200], ids, vectors, 10)
    assert computed < 0.4 * 200 * 2000
    assert {(q, i, s) for q, i, s in zip(*found)} == {(q, i, s) for q, _, i, s in _expected(ids, vectors, range(200), 10)}


def test_scores_of_any_size_are_ranked(spark):
    """Large components, also where scores differ by less than floating point can tell."""
    rows = [(0, [2.0**40, 3.0]), (1, [2.0**20, 1.0]), (2, [2.0**20, 2.0]), (3, [2.0**20, 2.0]), (4, [-2.0**60, 0.0]), (5, [1.0, 0.0])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=4)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [
        (0, 1, 2, 2**60 + 6), (0, 2, 3, 2**60 + 6), (0, 3, 1, 2**60 + 3), (0, 4, 5, 2**40)]
