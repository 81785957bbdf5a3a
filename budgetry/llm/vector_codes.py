"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Which entry is nearest is found through a memo of grid cells.  A part falls
into a coarse cell, a box.  Entries that are farther from every point of
the box than some other entry can never be nearest in it, so the memo keeps
the others for each cell met, and only those are compared with the part.
Copies and near copies, common in embeddings of web texts, share a cell.
All arithmetic is in whole numbers, so results do not depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetry.llm.texts import slices
from budgetry.sources.tables import materialize

#: Whole-number steps in a component of 1, and the largest component in steps (larger ones count as this).
SCALE = 1024
LARGEST = 1 << 27
#: Width of a grid cell in steps along every component.
CELL = 128
#: Cells that a task keeps; when full, it starts anew.
KEPT_CELLS = 50_000


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def in_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of steps, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


class CellMemo:
    """Finds the nearest of some entries (rows of whole numbers) by way of remembered grid cells."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}
        self.compared = 0

    def remember(self, cells: np.ndarray) -> None:
        """Keep the entries that can be nearest somewhere in each of the given cells."""
        low = (cells * CELL)[:, None, :]
        high = low + CELL - 1
        below, above = low - self.entries, self.entries - high
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = np.maximum(below ** 2, above ** 2).sum(axis=2)
        possible = nearest <= farthest.min(axis=1)[:, None]
        for cell, row in zip(cells, possible, strict=True):
            self.cells[cell.tobytes()] = np.flatnonzero(row)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of each point; ties go to the lower entry."""
        if len(self.cells) > KEPT_CELLS:
            self.cells = {}
        cells = points // CELL
        keys = [c.tobytes() for c in cells]
        new = {key: i for i, key in enumerate(keys) if key not in self.cells}
        if new:
            self.remember(cells[list(new.values())])
        choices = [self.cells[key] for key in keys]
        sizes = np.array([len(c) for c in choices])
        entry, point = np.concatenate(choices), np.repeat(np.arange(len(points)), sizes)
        self.compared += len(entry)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        least = np.minimum.reduceat(distance, starts)
        at = np.flatnonzero(distance == least[point])
        _, first = np.unique(point[at], return_index=True)
        return entry[at[first]], least


@dataclass
class Codebooks:
    """One codebook per part of a vector: an array of parts x entries x components, in steps."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        """Sha256 of all components as decimal numbers joined by commas, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def memos(self) -> list[CellMemo]:
        return [CellMemo(part) for part in self.entries]


def vectors_of(column: pa.Array, size: int) -> np.ndarray:
    return in_steps(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def kept_vectors(vectors: DataFrame, parts: int, column: str) -> tuple[DataFrame, int]:
    """The rows that can be coded, stored, and their vectors' length."""
    size = F.size(column)
    clean = materialize(vectors.where(finite(F.col(column)) & (size > 0) & (size % parts == 0)))
    sizes = clean.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (clean, 0) if sizes is None else (clean.where(size == sizes["size"]), sizes["size"])


def fit_codebooks(clean: DataFrame, size: int, parts: int, entries: int, rounds: int, column: str = "embedding",
                  order: str = "vec_id") -> Codebooks:
    """Codebooks after ``rounds`` of assigning all vectors and moving every entry to the mean of its parts.

    They start as the parts of the first vectors by ``order`` (``entries`` of
    them, or as many as there are).  Each task adds up its own vectors, so
    a round shuffles one row per task, part and entry.
    """
    first = clean.where(F.col(order).isNotNull()).orderBy(order, column).limit(entries).select(column).collect()
    width = size // parts
    books = in_steps(np.array([r[0] for r in first]).reshape(-1, parts, width)).transpose(1, 0, 2)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("entry", T.IntegerType()),
                           T.StructField("rows", T.LongType()), T.StructField("sums", T.ArrayType(T.LongType()))])

    for _ in range(rounds if len(first) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = Codebooks(books)) -> Iterator[pa.RecordBatch]:
            memos = books.memos()
            rows, sums = np.zeros(books.entries.shape[:2], dtype=np.int64), np.zeros_like(books.entries)
            for batch in slices(batches):
                points = vectors_of(batch.column(0), size).reshape(-1, parts, width)
                for part, memo in enumerate(memos):
                    entry, _ = memo.nearest(points[:, part])
                    np.add.at(rows[part], entry, 1)
                    np.add.at(sums[part], entry, points[:, part])
            part, entry = np.nonzero(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(rows[part, entry]),
                pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=schema.names)

        totals = clean.select(column).mapInArrow(add_up, schema).groupBy("part", "entry").agg(
            F.sum("rows").alias("rows"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))
        books = books.copy()
        for row in totals.collect():  # at most parts x entries rows
            books[row["part"], row["entry"]] = [s // row["rows"] for s in row["sums"]]
    return Codebooks(books)


def encode_vectors(clean: DataFrame, size: int, books: Codebooks, column: str = "embedding") -> DataFrame:
    """Add ``codes`` (array of entry numbers, one per part) and ``code_error`` (squared distance in steps, long)."""
    kept = [c for c in clean.columns if c not in ("codes", "code_error")]
    parts, _, width = books.entries.shape
    schema = T.StructType([*(clean.schema[c] for c in kept), T.StructField("codes", T.ArrayType(T.IntegerType())),
                           T.StructField("code_error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = books.memos()
        for batch in slices(batches):
            points = vectors_of(batch.column(kept.index(column)), size).reshape(-1, parts, width)
            found = [memo.nearest(points[:, part]) for part, memo in enumerate(memos)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(list(codes), pa.list_(pa.int32())), pa.array(sum(error for _, error in found))],
                names=schema.names)

    return clean.select(*kept).mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, column: str = "embedding",
                     order: str = "vec_id") -> tuple[DataFrame, Codebooks]:
    """The vectors with ``codes`` and ``code_error``, and the codebooks fitted to all of them.

    Rows whose vector is null, or holds null or non-finite components, are
    left out, and so are vectors that cannot be cut into equal parts or have
    another length than most.  Repeated rows count each.  Columns named
    ``codes`` or ``code_error`` are replaced, all others kept.  Components
    beyond 131,072 count as that.  An empty table gives empty codebooks.
    """
    clean, size = kept_vectors(vectors, parts, column)
    books = fit_codebooks(clean, size, parts, entries, rounds, column, order) if size else Codebooks(
        np.zeros((parts, 0, 0), dtype=np.int64))
    return encode_vectors(clean, size, books, column), books
