"""Nearest vectors, against all distances."""

import numpy as np

from almacen.llm.nearest_vectors import nearest_neighbours


def test_equals_all_distances_and_skips_unusable_rows(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(size=8).round(1) for i in range(300)}
    vectors[7] = vectors[8] = vectors[0]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] + [1.0] * 6), (904, [float("nan")] * 8), (None, [1.0] * 8), (905, [1.0, 2.0])]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in vectors.items()), *odd], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 50 = 0 or vec_id > 900"), k=5, query_block=3, candidate_block=40).collect()
    expected = []
    for q in range(0, 300, 50):
        near = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, score) for rank, (score, i) in enumerate(near[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_repeated_queries_keep_all_their_neighbours(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=8) for i in range(100)}
    asked = [(3, vectors[3]), (3, vectors[3]), (3, vectors[3]), (4, vectors[4]), (4, vectors[5])]
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table(vectors.items()), table(asked).repartition(3), k=10, query_block=2, candidate_block=30).collect()
    expected = []
    for q, vector in [asked[0], *asked[3:]]:
        near = sorted((float(np.sqrt(((vector - v) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i) for rank, (_, i) in enumerate(near[:10], 1)]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == sorted(expected)
