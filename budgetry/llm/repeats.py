"""Removal of passages that repeat across documents, by runs of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from budgetry.llm.texts import free_name, slices

#: A long sentence is cut before the word with the smallest hash of every so many in a row.  The words alone decide, so
#: a copied passage is cut alike wherever it was put, but for fewer than so many words at either end.
CUT_WORDS = 10
#: Words that a run of sentences must have to count as a passage.
RUN_WORDS = 30
#: An odd multiplier and its inverse modulo 2^64, to hash runs from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

NO_RUNS = (np.zeros(0, dtype=np.int64),) * 3

#: By code point, those from the last on alike: white space, and capital letters.
SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
CAPITAL = np.array([0x41 <= c <= 0x5A or 0xC0 <= c <= 0xDE and c != 0xD7 for c in range(0x3002)])


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def sentences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, words) of all sentences; code points, end exclusive.

    A sentence ends at a full stop, question or exclamation mark, at a line
    end, before a word that starts with a capital letter, and where
    ``CUT_WORDS`` cuts it.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kinds = np.minimum(codes, len(SPACE) - 1)
    edges = np.flatnonzero(np.diff(SPACE[kinds], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    n = len(start)
    if not n:
        return start, end, start
    lines = np.cumsum(codes == 0x0A)
    first = np.ones(n, dtype=bool)
    first[1:] = CAPITAL[kinds[start[1:]]] | np.isin(codes[end[:-1] - 1], (0x2E, 0x21, 0x3F)) | (lines[start[1:]] > lines[end[:-1] - 1])
    if n >= CUT_WORDS:
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers(FACTOR, len(codes)), dtype=np.uint64)])
        hashes = (sums[end] - sums[start]) * powers(INVERSE, len(codes))[start]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(FACTOR) >> np.uint64(16)
        rows = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)
        sentence = np.cumsum(first)
        whole = np.flatnonzero(sentence[:n - CUT_WORDS + 1] == sentence[CUT_WORDS - 1:])
        first[whole + CUT_WORDS - 1 - rows[whole, ::-1].argmin(axis=1)] = True  # the last one if several are smallest
    at = np.flatnonzero(first)
    after = np.append(at[1:], n)
    return start[at], end[after - 1], after - at


def sentence_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first sentence, last sentence, hash) of the runs to compare, by first sentence.

    For every sentence: the shortest run of ``RUN_WORDS`` words or more
    that starts with it, and the shortest that ends with it.
    """
    start, end, lengths = sentences(text)
    words = np.concatenate([[0], np.cumsum(lengths)])
    n = len(start)
    if words[-1] < RUN_WORDS:
        return NO_RUNS
    codes = np.array([xxh64_intdigest(text[a:b].encode()) for a, b in zip(start.tolist(), end.tolist(), strict=True)], dtype=np.uint64)
    ends = np.searchsorted(words, words[:-1] + RUN_WORDS)  # exclusive; n + 1 where the text ends before
    first = np.arange(n)[ends <= n]
    starts = np.searchsorted(words, words[1:] - RUN_WORDS, side="right") - 1
    last = np.arange(1, n + 1)[starts >= 0]
    runs = np.unique(np.concatenate([first * (n + 1) + ends[ends <= n], starts[starts >= 0] * (n + 1) + last]))
    first, last = runs // (n + 1), runs % (n + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers(FACTOR, n), dtype=np.uint64)])
    hashes = (sums[last] - sums[first]) * powers(INVERSE, n)[first]
    hashes ^= hashes >> np.uint64(29)
    return first, last - 1, hashes.view(np.int64)


def merged(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Runs (by first sentence) joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


RUNS = T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("known", T.BooleanType()), T.StructField("doc", T.LongType()),
    T.StructField("key", T.LongType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])


def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all texts, each hash once per batch of texts.

    Occurrences after the first one of the same batch are repeats whatever
    other tasks find (``known``).  They leave merged, under a hash of their
    own, so a passage that very many documents share stays few rows.
    """
    for batch in slices(batches, 8192):
        ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        found = [sentence_runs(t.as_py() or "") for t in batch.column(2)]
        row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        first, last, codes = (np.concatenate([f[i] for f in found]) for i in range(3))
        doc, key = ids[row], keys[row]
        order = np.lexsort((first, key, doc, codes))
        new = np.ones(len(order), dtype=bool)
        new[1:] = codes[order][1:] != codes[order][:-1]
        lead = order[new][np.cumsum(new) - 1]  # of each run, in this order, the first occurrence
        again = (doc[order] != doc[lead]) | (key[order] != key[lead]) | (first[order] != first[lead])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order[again]] = True
        lone = np.sort(order[new])  # by text again: equal keys side by side take less room in the shuffle
        yield pa.RecordBatch.from_arrays([
            pa.array(codes[lone]), pa.array(np.zeros(len(lone), dtype=bool)), pa.array(doc[lone]), pa.array(key[lone]),
            pa.array(first[lone].astype(np.int32)), pa.array(last[lone].astype(np.int32))], names=RUNS.names)
        spans = []
        at = np.flatnonzero(repeated)
        for part in np.split(at, np.flatnonzero(np.diff(row[at])) + 1) if len(at) else []:
            r = row[part[0]]
            spans += [(int(keys[r]) ^ a, True, int(ids[r]), int(keys[r]), a, b) for a, b in merged(first[part], last[part])]
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*spans, strict=True), (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.int32()),
                strict=True)], names=RUNS.names)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(key, spans) of the documents with runs that occurred before, in order of doc_id and position."""
    runs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"), "key", "text").mapInArrow(
        emit_runs, RUNS).select("hash", "known", F.struct("doc", "key", "first").alias("place"), "last")
    earliest = F.min("place").over(Window.partitionBy("hash", "known"))
    return (
        runs.withColumn("earliest", earliest)
        .where(F.col("known") | (F.col("place") != F.col("earliest")))
        .groupBy("place.key").agg(F.sort_array(F.collect_set(F.struct("place.first", "last"))).alias("spans"))
    )


def without_sentences(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the sentences in ``spans`` (sorted by first sentence), and how many went."""
    runs = merged(*(np.array([s[k] for s in spans]) for k in ("first", "last")))
    places = sentences(text)[0].tolist()
    parts, at = [], 0
    for first, last in runs:
        parts.append(text[at:places[first]])
        at = places[last + 1] if last + 1 < len(places) else len(text)
    return "".join([*parts, text[at:]]), sum(b - a + 1 for a, b in runs)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``removed_sentences`` (int).

    A sentence goes if a run of consecutive sentences around it, of
    ``RUN_WORDS`` words or more, occurred before: in a document with a
    smaller doc_id (null first) or earlier in the same one.  The first
    occurrence stays; all documents stay, if need be with an empty text.
    Rows that agree in doc_id and text count as one document.
    """
    kept = [c for c in docs.columns if c != "removed_sentences"]
    key, spans_name = (free_name(c, kept) for c in ("key", "spans"))
    keyed = docs.select(*kept, F.xxhash64("doc_id", "text").alias(key))
    found = repeated_runs(keyed.select("doc_id", "text", F.col(key).alias("key"))).toDF(key, spans_name)
    joined = keyed.join(found, key, "left").select(*kept, spans_name)
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("removed_sentences", T.IntegerType())])

    def run(batches):
        for batch in slices(batches):
            texts, spans = (batch.column(i).to_pylist() for i in (kept.index("text"), len(kept)))
            new = [without_sentences(t, s) if s else (t, 0) for t, s in zip(texts, spans, strict=True)]
            columns = list(batch.columns[:-1])
            columns[kept.index("text")] = pa.array([t for t, _ in new], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in new], pa.int32())], names=schema.names)

    return joined.mapInArrow(run, schema)
