"""Strict spans against Python's regular expressions, and what the trees add.  All addresses and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from made_up import SYLLABLES

from budgetry.llm.personal import find_personal_data, redacted, strict_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    digits = [int(d) for d in number[::-1]]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, m.start(), m.end()))
    return out


def found_spans(docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in docs.select("doc_id", strict_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()}


def test_strict_spans_equal_plain_patterns(spark):
    """Texts put together at random from pieces that nearly match, so that matches touch and restart."""
    rng = random.Random(3)
    pieces = ["a.b@c.de", "@", ".", "_", "x@y", "é", "😀", " ", "-", "+1 (201) 555-0101", "+", "(", "12.34.56.78", "1.2.3", "256",
              "4111 1111 1111 1111", "4111111111111111", "0000000000000", "7", "42 ", "1-2", "%", "a1", "\n", "99.300.1.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000)]
    found = found_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [t for i, t in enumerate(texts) if found[i] != plain_spans(t)] == []


def test_long_texts(spark):
    """Many matches, and long runs that never match, in linear time."""
    texts = ["me@host.org 10.0.0.1 " * 3000, "a" * 400_000, "1 " * 100_000, "1.1." * 50_000, "+1" * 50_000, "a@" * 100_000]
    found = found_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6))
    assert found[0] == plain_spans(texts[0])
    assert [len(found[i]) for i in range(1, 6)] == [0, 0, 25_000, 0, 0]


def corpus(spark):
    rng = random.Random(8)
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [f"word other phone +1 {number()} and more" for _ in range(200)]
    rows += [f"write to mail {rng.choice(SYLLABLES)}{rng.choice(SYLLABLES)}@host{i % 9}.example.com soon" for i in range(200)]
    rows += [f"order {rng.randint(10**8, 10**9)} has {rng.randint(1000, 9999)} parts" for _ in range(200)]
    rows += ["word other phone (345) 555-1234 and more", "write to mail zoé@host1.example.com soon", "order 123456789 has 1234 parts"]
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_trees_add_what_looks_alike(spark):
    """A phone number without country code and an address with an accent are found whole; order numbers are not."""
    docs = corpus(spark)
    found = find_personal_data(docs).withColumn("clean", redacted(F.col("text"), F.col("personal")))
    rows = {r.doc_id: r for r in found.collect()}
    spans = lambda i: {(s.kind, rows[i].text[s.start:s.end]) for s in rows[i].personal}
    assert spans(600) == {("number", "(345) 555-1234")}
    assert ("address", "zoé@host1.example.com") in spans(601)
    assert not any(spans(i) for i in (*range(400, 600), 602))
    assert rows[600].clean == "word other phone <number> and more"
    assert rows[601].clean == "write to mail <address> soon"


def test_odd_documents(odd_documents, no_documents):
    docs = odd_documents.withColumnRenamed("shard", "personal").withColumn("start", F.lit(1)).withColumn("found", F.lit("x"))
    found = find_personal_data(docs)
    assert found.columns == docs.columns and found.count() == docs.count()
    assert find_personal_data(no_documents).count() == 0
