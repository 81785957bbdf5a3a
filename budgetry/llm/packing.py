"""Packing of tokenised documents into fixed-length training windows with little padding.

Each task packs its own documents online.  A document's last part (shorter
than a window) goes into the fill level that leaves the smallest sum of
squared counts of partly filled windows; the counts per level are kept in
one array.  That keeps the levels evenly used, so a gap of nearly any
length is at hand.  Windows still open at the end are closed by cutting the
emptiest ones into the gaps of the others, so a task pads one window at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from budgetry.llm.bpe import encoder, read_definition
from budgetry.llm.texts import slices

#: Partly filled windows that a task holds in memory; beyond that it closes them as at its end.
MOST_OPEN = 1024

Piece = tuple[int, int, bytes, int]  # document, ids before it in the document, packed ids, ids of the document


class WindowPacker:
    """Places runs of token ids into windows of ``size`` ids; full windows collect in ``closed``."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, dtype=np.int64)  # partly filled windows by fill level
        self.open: dict[int, list[list[Piece]]] = {}
        self.closed: list[list[Piece]] = []

    def best_level(self, length: int) -> int:
        """The level (0: a new window) at which adding ``length`` ids raises the sum of squares least."""
        last = self.size - length
        leave = 1 - 2 * self.counts[:last + 1]
        arrive = 1 + 2 * self.counts[length:]
        arrive[last] = 0  # a full window is no longer counted
        leave[0] = 0
        change = np.where(self.counts[:last + 1] > 0, leave + arrive, np.iinfo(np.int64).max)
        change[0] = arrive[0]
        return last - int(np.argmin(change[::-1]))

    def add(self, document: int, ids: bytes) -> None:
        """Place one document's ids: full windows first, then the rest by the level rule."""
        total, width = len(ids) // 4, 4 * self.size
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self.closed.append([(document, at // 4, ids[at:at + width], total)])
        if whole < len(ids):
            self.place((document, whole // 4, ids[whole:], total))
        if self.counts.sum() > MOST_OPEN:
            self.close()

    def place(self, piece: Piece) -> None:
        length = len(piece[2]) // 4
        level = self.best_level(length)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + length == self.size:
            self.closed.append(window)
        else:
            self.open.setdefault(level + length, []).append(window)
            self.counts[level + length] += 1

    def close(self) -> None:
        """Close all open windows: pieces of the emptiest are cut to fill the fullest."""
        rest = [(level, w) for level in sorted(self.open, reverse=True) for w in self.open[level]]
        first, last = 0, len(rest) - 1
        while first <= last:
            room, window = self.size - rest[first][0], rest[first][1]
            while room and first < last:
                document, start, ids, total = rest[last][1].pop()
                window.append((document, start, ids[:4 * room], total))
                if len(ids) > 4 * room:
                    rest[last][1].append((document, start + room, ids[4 * room:], total))
                room -= min(room, len(ids) // 4)
                last -= not rest[last][1]
            self.closed.append(window)
            first += 1
        self.open = {}
        self.counts[:] = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int, end_id: int) -> DataFrame:
    """Token windows of all documents: one row per piece of a document in a window.

    Each text is encoded whole (null: empty) and followed by ``end_id``.
    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` (the window; unique, not gapless) and ``offset`` in the
    window.  Repeated rows are packed as separate documents; an empty table
    gives no rows.
    """
    definition = read_definition(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def run(batches):
        model, packer = encoder(definition), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 33

        def ready():
            nonlocal sequence
            rows = []
            for pieces in packer.closed:
                offset = 0
                for document, start, ids, total in pieces:
                    rows.append((document, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            packer.closed = []
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        types = None
        for batch in slices(batches):
            types = types or [batch.column(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for document, ids in zip(batch.column(0).to_pylist(), model.encode(texts), strict=True):
                packer.add(document, ids + end)
            yield ready()
        if types:
            packer.close()
            yield ready()

    return docs.select("doc_id", "text").mapInArrow(run, schema)
