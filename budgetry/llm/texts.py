"""Shared pieces of the text operators: the documents table and Arrow-batched text functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A word: a run of characters other than the ASCII space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that a Python worker turns into Python strings at a time.
ROWS_AT_A_TIME = 512

#: What this worker process keeps from task to task (such as encoded words), by the module that made it.
kept_in_worker: dict[str, object] = {}


def make_room(module: str) -> None:
    """Let go of what operators of other modules kept in this worker process: their stages are over."""
    for other in kept_in_worker.keys() - {module}:
        del kept_in_worker[other]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``<folder>/documents.parquet``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def free_name(name: str, taken: list[str]) -> str:
    """``name`` for a helper column, with underscores added until no column in ``taken`` is called so (in any case)."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few long texts are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_text_columns(docs: DataFrame, fields: list[T.StructField],
                      compute: Callable[[], Callable[[list[str]], list[pa.Array]]]) -> DataFrame:
    """Add (or replace) columns that are computed from ``text`` in Arrow batches.

    ``compute()`` runs once in each task and returns the function from a
    list of texts (a null text arrives as an empty string) to one Arrow
    array per field.  All other columns pass through unchanged.
    """
    new = [f.name for f in fields]
    kept = [c for c in docs.columns if c not in new]
    passed = [*kept, *([] if "text" in kept else ["text"])]
    schema = T.StructType([*(docs.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(compute.__module__)
        work = compute()
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(passed.index("text")).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *work(texts)], names=[*kept, *new])

    return docs.select(*passed).mapInArrow(run, schema)
