"""Language-model scores by context-tree weighting over bytes, beside a smoothed word model.

The byte before a position, the two before it and so on are its contexts;
they form a tree.  A byte is eight binary decisions, and every context that
the training texts hold has a Krichevsky-Trofimov estimate for each of them.
Context-tree weighting mixes the estimates of all depths, each by how well it
would have coded the training text.

The tree grows with the corpus and is never in one place.  Texts are dealt
into chunks, and a run of bytes (a context and the byte after it) that a chunk
holds many times is looked up once for it.  Contexts that share their last two
bytes are weighed together in one task; the few shorter ones are weighed first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from budgetry.llm.texts import slices
from budgetry.sources.tables import materialize

#: Bytes of context.
DEPTH = 5
#: Contexts that share this many last bytes are weighed in one task.
SHARED = 2
#: Bytes of text in a chunk (more if a single text is longer).
CHUNK_BYTES = 32 << 20
#: Runs of bytes that a task weighs at a time (more if more contexts share their last bytes).
RUNS_AT_A_TIME = 300_000
#: Runs that make up at least this share of the training bytes are sent to all tasks (so two million at most).
COMMON_RUN_SHARE = 2.0 ** -21
#: Words that make up at least this share of the training tokens are sent to all tasks (so a million at most).
COMMON_SHARE = 1e-6
#: A byte that UTF-8 never uses stands before and after each text.
END = 0xFF


def text_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes (A-Z in lower case), each between end bytes; and where each text's scored bytes end."""
    start, end = bytes([END]) * DEPTH, bytes([END])
    parts = [start + t.encode().lower() + end for t in texts]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([len(p) for p in parts])


def scored_positions(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which bytes are predicted: all but the end bytes before each text."""
    scored = np.ones(len(data), dtype=bool)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    for i in range(DEPTH):
        scored[starts + i] = False
    return scored


def byte_runs(data: np.ndarray) -> np.ndarray:
    """Each byte (lowest) with the DEPTH bytes before it, the nearest first, as one number."""
    runs = np.zeros(len(data), dtype=np.int64)
    for back in range(DEPTH + 1):
        runs[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    return runs


def in_chunks(docs: DataFrame) -> DataFrame:
    """Add ``chunk``: consecutive texts of one partition, together about CHUNK_BYTES long."""
    schema = T.StructType([*docs.schema, T.StructField("chunk", T.LongType())])
    text = docs.columns.index("text")

    def run(batches):
        first, size = TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches):
            lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64)
            before = size + np.cumsum(lengths) - lengths
            size += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + before // CHUNK_BYTES)], names=schema.names)

    return docs.mapInArrow(run, schema)


def packed_rows(docs: DataFrame) -> DataFrame:
    """(chunk, rows): the rows of each chunk as compressed Arrow streams of a few hundred, for a smaller shuffle."""
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("rows", T.BinaryType())])

    def run(batches):
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in slices(batches):
            chunks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for start, end in zip(cuts, cuts[1:]):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                    stream.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunks[start:start + 1]), pa.array([out.getvalue().to_pybytes()], pa.binary())], names=schema.names)

    return docs.select("chunk", "kept", "text").mapInArrow(run, schema)


def chunk_runs(docs: DataFrame) -> DataFrame:
    """(chunk, run, seen): the distinct runs of bytes in each chunk, and how often its training texts hold them."""
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("chunk", "run", "seen")])

    def run(batches):
        chunk, kept = None, [np.zeros(0, dtype=np.int64)] * 2

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(kept[0]), chunk)), *map(pa.array, kept)], names=schema.names)

        for batch in slices(batches, 2048):
            chunks = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if chunk is not None and chunk != chunks[start]:
                    yield rows()
                    kept = [np.zeros(0, dtype=np.int64)] * 2
                chunk = chunks[start]
                learned = np.array(part.column(1).to_pylist(), dtype=bool)
                texts = [t or "" for t in part.column(2).to_pylist()]
                for weight in (0, 1):
                    data, ends = text_bytes([t for t, use in zip(texts, learned, strict=True) if use == weight])
                    if len(data):
                        found, counts = np.unique(byte_runs(data)[scored_positions(data, ends)], return_counts=True)
                        merged, place = np.unique(np.concatenate([kept[0], found]), return_inverse=True)
                        seen = np.bincount(place, weights=np.concatenate([kept[1], counts * weight]))
                        kept = [merged, seen.astype(np.int64)]
        if chunk is not None:
            yield rows()

    return docs.select("chunk", "learned", "text").mapInArrow(run, schema)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by 6."""
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
            - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)))


def weigh(runs: np.ndarray, seen: np.ndarray, top: int, depth: int,
          above: list[np.ndarray] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """log10 probability of each run's last byte after the bytes before it, by contexts of ``top`` to ``depth`` bytes.

    ``runs`` are distinct and ascending, ``seen`` their counts in training
    (0 for runs that are only asked for).  The state at a context holds,
    for each decision: the weighted estimates of the contexts up to it, the
    weight left for longer ones, and its own estimate, which takes that
    weight where training never saw a longer one.  ``above`` has the states
    at the contexts of ``top - 1`` bytes, by context and decision.  Without
    it, the second result has those at the contexts of ``depth - 1`` bytes.
    """
    keys, counts, shorter = {depth: runs}, {depth: seen.astype(np.float64)}, {}
    for d in range(depth, top, -1):
        keys[d - 1], shorter[d] = np.unique(keys[d] & ((1 << 8 * d) - 1), return_inverse=True)
        counts[d - 1] = np.bincount(shorter[d], weights=counts[d])
    scores, states = np.zeros(len(runs)), []
    for bit in range(8):
        place, first, total, one, stop = {}, {}, {}, {}, {}
        coded = np.zeros(0)
        for d in range(depth, top - 1, -1):
            decision = keys[d] >> (8 - bit)  # the context and the bits of the byte so far
            new = np.concatenate([[True], decision[1:] != decision[:-1]])
            first[d], place[d] = np.flatnonzero(new), np.cumsum(new) - 1
            total[d] = np.add.reduceat(counts[d], first[d])
            ones = np.add.reduceat(counts[d] * (keys[d] >> (7 - bit) & 1), first[d])
            one[d] = (ones + 0.5) / (total[d] + 1)
            own = log_gamma(ones + 0.5) + log_gamma(total[d] - ones + 0.5) - log_gamma(total[d] + 1) - np.log(np.pi)
            if d == depth:
                stop[d], coded = np.ones(len(own)), own
            else:
                longer = np.bincount(place[d][shorter[d + 1][first[d + 1]]], weights=coded, minlength=len(own))
                coded = np.logaddexp(own, longer) - np.log(2)
                stop[d] = np.exp(own - np.log(2) - coded)
        if above is None:
            state = np.repeat([[0.0], [1.0], [0.5]], len(first[top]), axis=1)
        else:
            state = above[bit][:, (keys[top][first[top]] & ((1 << 8 * top) - 1)) >> (8 - bit)]
        for d in range(top, depth + 1):
            if d > top:
                state = state[:, place[d - 1][shorter[d][first[d]]]]
            mixed, left, _ = state
            state = np.where(total[d] > 0, [mixed + left * stop[d] * one[d], left * (1 - stop[d]), one[d]], state)
            if above is None and d == depth - 1:
                states.append(state)
        likely = (state[0] + state[1] * state[2])[place[depth]]
        scores += np.log10(np.where(runs >> (7 - bit) & 1, likely, 1 - likely))
    return scores, states


def short_contexts(runs: DataFrame) -> list[np.ndarray]:
    """The states at all contexts of SHARED - 1 bytes; needs the counts of runs of SHARED + 1 bytes only."""
    found = runs.where("seen > 0").groupBy(F.col("run").bitwiseAND(F.lit((1 << 8 * (SHARED + 1)) - 1)).alias("run")).agg(
        F.sum("seen").alias("seen")).toArrow()
    every = np.arange(1 << 8 * SHARED)  # states are wanted for contexts without training texts, too
    keys, place = np.unique(np.concatenate([found["run"].to_numpy(), every]), return_inverse=True)
    seen = np.bincount(place, weights=np.concatenate([found["seen"].to_numpy(), np.zeros(len(every))]))
    return weigh(keys, seen, 0, SHARED)[1]


def run_scores(runs: DataFrame) -> DataFrame:
    """(run, seen, score) of each distinct run: log10 probability of its last byte after the bytes before it."""
    above = runs.sparkSession.sparkContext.broadcast(short_contexts(runs))
    schema = T.StructType([T.StructField("run", T.LongType()), T.StructField("seen", T.LongType()),
                           T.StructField("score", T.FloatType())])

    def scored(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, seen = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in (0, 1))
        order = np.argsort(keys)
        scores, _ = weigh(keys[order], seen[order], SHARED, DEPTH, above.value)
        columns = keys[order], seen[order], scores.astype(np.float32)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []
        waiting = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = batch.column(2).to_numpy()
            cut = int(np.searchsorted(ends, ends[-1]))  # the last group may go on in the next batch
            if waiting + cut >= RUNS_AT_A_TIME and (cut or parts and parts[-1].column(2)[-1].as_py() != ends[0]):
                yield scored([*parts, batch.slice(0, cut)])
                parts, waiting, batch = [], 0, batch.slice(cut)
            parts.append(batch)
            waiting += batch.num_rows
        if parts:
            yield scored(parts)

    shared = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return runs.groupBy("run").agg(F.sum("seen").alias("seen")).withColumn("shared", shared).repartition(
        "shared").sortWithinPartitions("shared").mapInArrow(run, schema)


def text_scores(texts: list[str], runs: pd.Index, scores: np.ndarray) -> np.ndarray:
    """log10 probability of each text with its end; ``runs`` and ``scores`` cover all their runs."""
    data, ends = text_bytes(texts)
    scored = scored_positions(data, ends)
    values = np.zeros(len(data))
    values[scored] = scores[runs.get_indexer(byte_runs(data)[scored])]
    return np.add.reduceat(values, np.concatenate([[0], ends[:-1]]))


def hashed(words: list[bytes]) -> np.ndarray:
    """Signed 64-bit hashes of words."""
    return np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts; word is a 64-bit hash."""
    schema = T.StructType([T.StructField("word", T.LongType()), T.StructField("count", T.LongType())])

    def rows(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(hashed(list(seen))), pa.array(list(seen.values()), pa.int64())],
                                          names=schema.names)

    def run(batches):
        seen: Counter[bytes] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update((text or "").encode().lower().split())
            if len(seen) > 1_000_000:
                yield rows(seen)
                seen = Counter()
        yield rows(seen)

    return docs.select("text").mapInArrow(run, schema).groupBy("word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score all documents with models learned from those for which ``learn_from`` holds.

    Replaces ``text`` by n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, word_score (log10 probability under word
    frequencies, each count raised by 0.1), byte_score (log10 probability
    under the context tree, the end included) and bits_per_byte (its code
    length per byte).  A null text counts as empty.  Without training
    documents both models are uniform.  Columns with other names stay as
    they are, whatever they are called.
    """
    fields = {"n_tokens": T.LongType(), "n_known": T.LongType(), "word_score": T.DoubleType(),
              "byte_score": T.DoubleType(), "bits_per_byte": T.DoubleType(), "rare": T.ArrayType(T.LongType())}
    kept = [c for c in docs.columns if c not in {"text", "train_tokens", *fields} - {"rare"}]
    texts = materialize(in_chunks(docs.select(  # a struct needs a field even if only texts are given
        F.struct(*kept, F.lit(0).alias("text")).alias("kept"), F.coalesce(learn_from, F.lit(False)).alias("learned"), "text")), "zstd")
    runs = materialize(chunk_runs(texts), "zstd")
    tree = materialize(run_scores(runs))
    share = (tree.agg(F.sum("seen")).first()[0] or 0) * COMMON_RUN_SHARE
    often = tree.where(F.col("seen") >= max(2, share)).select("run", "score")
    everywhere = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in often.toArrow().columns])
    byte_scores = runs.select("chunk", "run").join(F.broadcast(often.select("run")), "run", "left_anti").join(
        tree.select("run", "score"), "run")

    training = texts.where("learned")
    words = materialize(word_counts(training))
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.where(F.col("count") >= max(2, total * COMMON_SHARE)).toPandas()
    common = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["word"].tolist(), frequent["count"].tolist(), strict=True)))
    base = float(np.log10(total + 0.1 * (distinct + 1)))
    end = float(np.log10(ends + 0.1)) - base
    schema = T.StructType([texts.schema["kept"], *(T.StructField(*f) for f in fields.items())])

    def run(chunk: pa.Table, scores: pa.Table) -> pa.Table:
        known: dict[bytes, float] = {}  # log10 of a common word's raised count; 0 marks other words
        counts = common.value
        run_keys, run_values = (np.concatenate([common_part, scores[name].to_numpy()])
                                for common_part, name in zip(everywhere.value, ("run", "score"), strict=True))
        places = pd.Index(run_keys)
        done = []
        for batch in (b for rows in chunk["rows"] for b in pa.ipc.open_stream(rows.as_buffer())):
            texts_ = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, score in zip(texts_, text_scores(texts_, places, run_values).tolist(), strict=True):
                data = text.encode().lower()
                tokens = data.split()
                new = [w for w in set(tokens) if w not in known]
                for word, code in zip(new, hashed(new).tolist(), strict=True):
                    count = counts.get(code)
                    known[word] = np.log10(count + 0.1) if count else 0.0
                values = [known[w] for w in tokens]
                rare = [w for w, v in zip(tokens, values, strict=True) if not v]
                rows.append((len(tokens) + 1, len(tokens) - len(rare) + (ends > 0),
                             sum(values) - base * len(tokens) + end, score,
                             -score / np.log10(2) / (len(data) + 1), hashed(rare)))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
            done.append(pa.RecordBatch.from_arrays(
                [batch.column("kept"), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                names=schema.names))
        return pa.Table.from_batches(done)

    scored = materialize(packed_rows(texts).groupBy("chunk").cogroup(byte_scores.groupBy("chunk")).applyInArrow(
        run, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row").agg(
        F.count("count").alias("rare_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.1))).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        *(F.col("kept")[c].alias(c) for c in kept), "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("word_score") + F.coalesce("rare_score", F.lit(0.0))).alias("word_score"), "byte_score", "bits_per_byte")
