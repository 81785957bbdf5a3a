"""Approximate nearest neighbours by cosine, with an adaptive scan of the dimensions.

Vectors are spread over lists around centroids.  A query scans the lists
whose centroids are nearest.  Within a list, vectors are rotated at random,
so any few dimensions estimate the whole distance, and are read in blocks
of columns: after each block a hypothesis test drops the candidates that
can hardly be among the nearest, and only the others are read further.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetry.sources.tables import materialize

#: Vectors that fit the centroids (those with the smallest hashed ids), and the most lists.
SAMPLE = 16_384
MOST_LISTS = 1_024
#: Columns in a block, and the test's width: larger drops fewer true neighbours and reads more columns.
COLUMNS = 16
WIDTH = 2.1
#: Vectors and queries of a list that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision (first by the largest component, so that no square overflows)."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means on a sample of unit vectors."""
    rng = np.random.default_rng(7)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centroids)
    return centroids


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def scan_list(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which (query, vector) pairs of unit rows may be among each query's k nearest of this list."""
    size = queries.shape[1]
    turn = rotation(size)
    q, v = queries @ turn, vectors @ turn
    alive = np.ones((len(q), len(v)), dtype=bool)
    if len(v) <= k:
        return alive
    first = max(k, min(len(v), 8 * k))
    bound = 2 - 2 * np.partition(q @ v[:first].T, first - k, axis=1)[:, first - k]  # squared distance of the k-th so far
    rows, columns = np.arange(len(q)), np.arange(len(v))
    near = np.zeros(alive.shape)  # squared distance over the columns read
    for start in range(0, size, COLUMNS):
        part = slice(start, start + COLUMNS)
        a, b = q[rows, part], v[columns, part]
        near += (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        read = min(start + COLUMNS, size)
        limit = bound[rows] * (read / size if read == size else read / size * (1 + WIDTH / np.sqrt(read)) ** 2) + 1e-9
        live = alive[np.ix_(rows, columns)] & (near <= limit[:, None])
        alive[np.ix_(rows, columns)] = live
        keep_rows, keep_columns = live.any(axis=1), live.any(axis=0)
        rows, columns, near = rows[keep_rows], columns[keep_columns], near[np.ix_(keep_rows, keep_columns)]
    return alive


def nearest_in_list(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest vectors of one list by exact cosine, ties to the smaller id."""
    out: list[tuple] = []
    if len(queries) and len(vectors):
        q, v = (unit(np.stack(x.to_numpy()).astype(np.float64)) for x in (queries["query"], vectors["embedding"]))
        query_ids, vec_ids = queries["query_id"].to_numpy(), vectors["vec_id"].to_numpy()
        alive = scan_list(q, v, k + 1)  # the query itself may be one of them
        for i, query_id in enumerate(query_ids):
            found = np.flatnonzero(alive[i] & (vec_ids != query_id))
            scores = (v[found] * q[i]).sum(axis=1)
            for j in np.lexsort((vec_ids[found], -scores))[:k]:
                out.append((query_id, vec_ids[found[j]], scores[j]))
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
        {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, probe_share: float = 0.6) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), vec_id, score (cosine).

    ``vectors`` has vec_id (long) and embedding (array of numbers); rows for
    which ``is_query`` holds are the queries, and every other row is a
    candidate for each of them.  A query scans ``probe_share`` of the lists
    that hold vectors, and more while those hold fewer than k others:
    0.6 finds over nine in ten true neighbours even among vectors without
    any cluster structure; clustered ones need less.  Null, zero and
    non-finite vectors, rows without an id and vectors of another length
    than the sample's most frequent one take no part.  With fewer than k
    candidates all are returned; repeated rows are separate candidates.
    """
    clean = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    count = clean.count()
    sample = [r[0] for r in clean.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()]
    sizes = [len(x) for x in sample]
    size = max(set(sizes), key=lambda s: (sizes.count(s), s), default=1)
    points = np.unique(np.array([x for x in sample if len(x) == size], dtype=np.float64).reshape(-1, size), axis=0)
    lists = max(1, min(MOST_LISTS, round(count ** 0.5), len(points) // 4))
    centroids = fit_centroids(unit(points), lists) if len(points) else np.zeros((1, size))

    def assign(batches):
        for rows in batches:
            if len(rows):
                vectors = unit(np.stack(rows["embedding"].to_numpy()).astype(np.float64))
                rows["list"] = (vectors @ centroids.T).argmax(axis=1)
                yield rows

    schema = T.StructType([*clean.schema, T.StructField("list", T.IntegerType())])
    placed = materialize(clean.where(F.size("embedding") == size).mapInPandas(assign, schema))
    filled = sorted(tuple(r) for r in placed.groupBy("list").count().collect())  # at most MOST_LISTS rows
    used, sizes = np.array(filled, dtype=np.int64).reshape(-1, 2).T
    probes = max(1, round(probe_share * len(used)))

    def probe(batches):
        for rows in batches:
            if len(rows):
                near = unit(np.stack(rows["query"].to_numpy()).astype(np.float64)) @ centroids[used].T
                order = np.argsort(-near, axis=1, kind="stable")
                needed = (np.cumsum(sizes[order], axis=1) < k + 1).sum(axis=1) + 1  # lists until k vectors besides the query
                rows["probed"] = [used[lists[:max(probes, n)]] for lists, n in zip(order, needed, strict=True)]
                yield rows

    queries = placed.where("is_query").dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    asked = materialize(queries.mapInPandas(probe, T.StructType([
        *queries.schema, T.StructField("probed", T.ArrayType(T.IntegerType()))]))).withColumn(
        "list", F.explode("probed")).drop("probed")

    blocks = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    chunks = asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("chunks"))
    plan = F.broadcast(materialize(blocks.join(chunks, "list")))  # one row per list
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    one_of = lambda n, key: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    keys = ["list", "block", "chunk"]
    candidates = placed.join(plan, "list").select(
        "list", one_of("blocks", "vec_id").alias("block"), every("chunks").alias("chunk"), "vec_id", "embedding")
    asked = asked.join(plan, "list").select(
        "list", every("blocks").alias("block"), one_of("chunks", "query_id").alias("chunk"), "query_id", "query")
    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        lambda q, v: nearest_in_list(q, v, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
