import math

import numpy as np
from pyspark.sql import functions as F

from marketstar.llm import nearest_vectors as nv


def _exact(ids, vectors, query, k=5):
    scores = vectors @ query[1] / np.sqrt((vectors**2).sum(1)) / np.sqrt((query[1] ** 2).sum())
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query[0]][:k]
    return [(int(ids[i]), scores[i]) for i in order]


def test_recall_against_brute_force_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nv, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(nv, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 32)) + 2 * rng.standard_normal((10, 32))[rng.integers(0, 10, 3000)]
    vectors[5::500] = vectors[5]  # copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for row in nv.nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0)).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, rows in found.items():
        rows.sort()
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5] and q not in [r[1] for r in rows]
        exact = dict(_exact(np.arange(3000), vectors, (q, vectors[q])))
        hits += len(exact.keys() & {r[1] for r in rows})
        assert all(math.isclose(r[2], exact[r[1]], abs_tol=1e-12) for r in rows if r[1] in exact)
    assert hits / (5 * len(found)) >= 0.95


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [None, 1.0]),
            (6, [math.nan, 1.0]), (7, [math.inf, 1.0]), (8, [1.0, 0.0, 0.0]), (50, [0.0, 1.0]), (100, []), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nv.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r[0], r[1], r[2], round(r[3], 6)) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 50, 0.0), (50, 1, 0, 0.0), (50, 2, 1, 0.0), (50, 3, 2, 0.0)]
    assert nv.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_tiny_and_huge_vectors_and_repeated_ids(spark):
    rows = [(0, [1e-200, 0.0]), (1, [3e-320, 3e-320]), (2, [1e300, 1e299]), (3, [0.0, 1.0]), (3, [0.0, 1.0]), (3, [1.0, 9.0]), (0, [1e-200, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nv.nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], round(r["score"], 4)) for r in found] == [(2, 0.995), (1, 0.7071), (3, 0.0)]
