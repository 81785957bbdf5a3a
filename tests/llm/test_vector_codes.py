"""Vector codes against plain nearest-entry search over all entries."""

import math

import numpy as np

from budgetry.llm.vector_codes import CellMemo, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    points = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in points.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups: dict[int, list] = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k], strict=True)] if k in groups else e for k, e in enumerate(books[p])]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_equals_plain_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 8)).round(2)
    vectors[200:] = vectors[rng.integers(0, 20, 100)]  # copies share cells
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(4)
    coded, books = compress_vectors(df, parts=2, entries=16, rounds=3)
    plain_books, plain = plain_codes(rows, 2, 16, 3)
    assert books.entries.tolist() == plain_books
    assert {r.vec_id: (r.codes, r.code_error) for r in coded.collect()} == plain


def test_memo_skips_dominated_entries():
    """Far entries are not compared again, and ties go to the lower one."""
    entries = np.array([[0, 0], [5000, 5000], [0, 0], [-9000, 40]])
    memo = CellMemo(entries)
    entry, distance = memo.nearest(np.array([[3, 4]] * 10 + [[4990, 5000]]))
    assert entry.tolist() == [0] * 10 + [1] and distance.tolist() == [25] * 10 + [100]
    assert memo.compared == 2 * 10 + 1


def test_odd_vectors(spark):
    """Null, short, non-finite and huge vectors, repeated rows, and columns that the result also has."""
    good = [0.5, -0.25, 0.0, 1.0]
    rows = [(1, good, 7), (1, good, 7), (2, None, 7), (3, [0.1, None, 0.2, 0.3], None), (4, [float("nan")] * 4, 1),
            (5, [float("inf")] * 4, 1), (6, [0.0] * 4, None), (7, [1.0, 2.0], 1), (None, good, None), (8, [3e38, 0.0, 0.0, -3e38], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "codes")
    coded, _ = compress_vectors(df, parts=2, entries=4, rounds=2)
    found = coded.collect()
    assert sorted((r.vec_id is not None, r.vec_id or 0) for r in found) == [(False, 0), (True, 1), (True, 1), (True, 6), (True, 8)]
    assert coded.columns == ["vec_id", "embedding", "codes", "code_error"]
    assert all(r.code_error >= 0 for r in found)


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.entries.size == 0
