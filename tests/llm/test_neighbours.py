import os

import numpy as np
from pyspark.sql import functions as F

from budgetry.llm.neighbours import nearest_neighbours


def exact(rows, queries, k):
    rows = [(i, np.array(v, dtype=float)) for i, v in rows]
    units = {i: v / np.linalg.norm(v) for i, v in rows}
    return {q: sorted(((-round(float(units[q] @ u), 12), i) for i, u in units.items() if i != q))[:k] for q in queries}


def test_recall_and_exact_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 5).collect()
    rows = [(r.vec_id, r.embedding) for r in vectors.collect()]
    best = exact(rows, [i for i, _ in rows if i % 50 == 0], 5)
    assert len(found) == 5 * len(best)
    hits = sum((r.vec_id in {i for _, i in best[r.query_id]}) for r in found)
    assert hits / len(found) >= 0.9
    scores = {q: {i: -s for s, i in exact(rows, [q], len(rows))[q]} for q in list(best)[:5]}
    assert all(abs(scores[r.query_id][r.vec_id] - r.score) < 1e-9 for r in found if r.query_id in scores)


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.5, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (None, [1.0, 0.0]), (9, [1.0]), (50, None), (100, [0.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("list", F.lit("kept"))
    found = sorted(tuple(r) for r in nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, 3, probe_share=1.0).collect())
    assert [(q, k, v) for q, k, v, _ in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (100, 1, 3), (100, 2, 0), (100, 3, 1)]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert nearest_neighbours(one, F.lit(True), 5).count() == 0
    assert nearest_neighbours(one.limit(0), F.lit(True), 5).count() == 0


def test_small_tables_give_all_they_can(spark):
    """At default settings a query finds k others, or all there are."""
    rng = np.random.default_rng(1)
    for n in (4, 9, 13):
        rows = [(i, rng.normal(size=6).tolist()) for i in range(n)]
        found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 5)
        assert found.count() == min(5, n - 1)


def test_recall_among_copies(spark):
    """A third of all vectors are copies of one; the other lists must still be searched well enough."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    one = vectors.where("vec_id = 7").select("embedding")
    copies = spark.range(1_000_001, 1_001_001).withColumnRenamed("id", "vec_id").crossJoin(one)
    rows = [(r.vec_id, r.embedding) for r in vectors.unionByName(copies).collect()]
    found = nearest_neighbours(vectors.unionByName(copies), F.col("vec_id") % 50 == 0, 5)
    best = exact(rows, [i for i, _ in rows if i % 50 == 0][:60], 5)
    worst = {q: -nearest[-1][0] for q, nearest in best.items()}
    hits = [r.score >= worst[r.query_id] - 1e-9 for r in found.collect() if r.query_id in worst]
    assert len(hits) == 5 * len(best) and sum(hits) / len(hits) >= 0.9
