import math
import re
from collections import Counter

from pyspark.sql import functions as F

from budgetry.llm.quality import CUTOFFS, binomial_tail, judge_quality, text_measures
from made_up import made_up_text


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_of_odd_documents(odd_documents):
    for r in text_measures(odd_documents).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.text)


def test_measures_of_repetitive_texts(spark):
    base = made_up_text(5, 30).split()
    texts = [" ".join(base[:n] + base[a:b] + base[:k]) for n in (5, 9, 20) for a, b in ((0, 8), (3, 12), (0, 0)) for k in (0, 7, 8, 9)]
    for r in text_measures(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).collect():
        assert r.n_repeat_words == measures(r.text)[4]


def test_exact_binomial_bound(spark):
    cases = [(k, n) for n in (1, 10, 300, 5000) for k in (0, 1, 2, 5, 40) if k < n * 0.01 or k == 0]
    rows = spark.createDataFrame(cases, "k long, n long").withColumn("p", binomial_tail(F.col("k"), F.col("n"), 0.01)).collect()
    for r in rows:
        exact = sum(math.comb(r.n, i) * 0.01 ** i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, exact, rel_tol=1e-9)


def test_rules_reject_junk_and_spare_good_texts(spark):
    rows = [(i, made_up_text(i, 60) if i % 5 else " ".join(w + "###" for w in made_up_text(i, 60).split()), "en", int(i % 5 > 0))
            for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    judged = judge_quality(docs.drop("quality"), docs.select("doc_id", "quality")).join(docs.select("doc_id", "quality"), "doc_id")
    shares = {r.quality: r.rejected for r in judged.groupBy("quality").agg(
        F.avg((F.size("rejected_by") > 0).cast("int")).alias("rejected")).collect()}
    assert shares[0] == 1 and shares[1] <= 0.04


def test_too_few_labels_reject_nothing(odd_documents, no_documents):
    labels = odd_documents.select("doc_id", F.lit(1).alias("quality"))
    assert judge_quality(odd_documents, labels).where(F.size("rejected_by") > 0).count() == 0
    assert judge_quality(no_documents, labels).count() == 0
    assert all(c == sorted(c) for c in CUTOFFS.values())


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "some words", "en", "a", "b", "c")],
                                 "doc_id long, text string, lang string, measured string, stratum string, line_counts string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    (row,) = judge_quality(docs, labels).collect()
    assert (row.measured, row.stratum, row.line_counts, row.n_words) == ("a", "b", "c", 2)
    assert judge_quality(docs, labels, stratum="stratum").first().stratum == "b"
