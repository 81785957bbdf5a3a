import functools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from budgetry.llm import context_tree
from budgetry.llm.context_tree import DEPTH, END, SHARED, score_texts
from made_up import made_up_text


def test_word_scores_and_held_out_texts(spark):
    docs = [(i, made_up_text(i, 50 + i)) for i in range(200)] + [(200, None), (201, "Unseen WORDS the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(frame, F.col("doc_id") % 10 != 0).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in docs}
    seen = Counter(w for i, ws in tokens.items() if i % 10 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    for i, words in tokens.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert math.isclose(r.word_score, sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), rel_tol=1e-9)
    held = [rows[i] for i in range(0, 200, 10)]
    letters = Counter(" ".join(made_up_text(i, 50 + i).lower() for i in range(200)))
    entropy = -sum(n / letters.total() * math.log2(n / letters.total()) for n in letters.values())
    assert np.mean([r.bits_per_byte for r in held]) < 0.8 * entropy


def plain_byte_score(training: list[str], text: str) -> float:
    """log10 probability of a text by recursion over a dictionary of all contexts."""
    def coded(text):
        data = bytes([END]) * DEPTH + text.encode().lower() + bytes([END])
        return [(data[at - DEPTH:at], format(data[at], "08b")) for at in range(DEPTH, len(data))]

    seen, longer = Counter(), {}
    for context, bits in (step for t in training for step in coded(t)):
        for depth in range(DEPTH + 1):
            suffix = context[DEPTH - depth:]
            for bit in range(8):
                seen[suffix, bits[:bit + 1]] += 1
                if depth:
                    longer.setdefault((suffix[1:], bits[:bit]), set()).add(suffix)

    def own(context, start):
        zeros, ones = seen[context, start + "0"], seen[context, start + "1"]
        return zeros, ones, math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(context, start, deepest):
        """Log probability of all training decisions here, and the weight of this context's own estimate."""
        alone = own(context, start)[2]
        if len(context) == deepest:
            return alone, 1.0
        below = sum(weighted(c, start, deepest)[0] for c in longer.get((context, start), ()))
        return np.logaddexp(alone, below) - math.log(2), 1 / (1 + math.exp(min(below - alone, 700)))

    score = 0.0
    for context, bits in coded(text):
        for bit in range(8):
            mixed, left, last = 0.0, 1.0, 0.5
            for depth in range(DEPTH + 1):
                here = context[DEPTH - depth:]
                zeros, ones, _ = own(here, bits[:bit])
                if zeros + ones:
                    stop = weighted(here, bits[:bit], SHARED if depth < SHARED else DEPTH)[1]
                    last = ((ones if bits[bit] == "1" else zeros) + .5) / (zeros + ones + 1)
                    mixed, left = mixed + left * stop * last, left * (1 - stop)
            score += math.log10(mixed + left * last)
    return score


@pytest.mark.parametrize("small", [False, True])
def test_byte_scores_equal_a_plain_recursion(spark, monkeypatch, small):
    """Also when texts fall into many chunks and tasks weigh few contexts at a time."""
    if small:
        monkeypatch.setattr(context_tree, "CHUNK_BYTES", 300)
        monkeypatch.setattr(context_tree, "RUNS_AT_A_TIME", 50)
    texts = [made_up_text(i, 40) for i in range(12)] + ["", "ÄÖ 日本 the", None, made_up_text(1, 40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(3)
    rows = score_texts(frame, F.col("row") % 4 != 0).collect()
    training = [t or "" for i, t in enumerate(texts) if i % 4]
    assert len(rows) == len(texts)
    for r in rows:
        assert math.isclose(r.byte_score, plain_byte_score(training, texts[r.row] or ""), rel_tol=1e-5)


def test_every_context_counts(spark):
    """A context that a large corpus holds only a few times still decides what follows it."""
    common = [(made_up_text(i, 300),) for i in range(200)]
    rare = [("qzxjw" + "k" * 3,)] * 4
    learned = spark.createDataFrame([*common, *rare], "text string")
    score = score_texts(learned, F.lit(True)).where("n_tokens = 2").first().byte_score
    without = score_texts(spark.createDataFrame([*common, rare[0]], "text string"), F.length("text") > 10)
    assert score > 0.5 * without.where("n_tokens = 2").first().byte_score


def test_clashing_columns_stay(spark):
    names = ["row", "rare", "kept", "chunk", "run", "seen", "learned", "word", "count"]
    docs = spark.createDataFrame([(i, "a b c", *names) for i in range(3)], ["doc_id", "text", *names])
    assert {tuple(r[n] for n in names) for r in score_texts(docs, F.lit(True)).collect()} == {tuple(names)}
    only_text = score_texts(docs.select("text"), F.lit(None).cast("boolean"))
    assert only_text.count() == 3


@pytest.mark.parametrize("training", ["all", "none"])
def test_odd_documents(odd_documents, no_documents, training):
    rows = score_texts(odd_documents, F.lit(training == "all")).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.byte_score < 0 and math.isfinite(r.word_score) for r in rows)
    assert score_texts(no_documents, F.lit(True)).count() == 0
