"""Personal data in texts: fixed patterns, and further candidates chosen by boosted trees.

Strict patterns find e-mail and IP addresses, card and phone numbers.  Two
generous generators propose further spans (anything like an address with an
at-sign, any run of digit groups).  What the strict checks say about these
candidates serves as their label, and gradient-boosted trees learn it from
the candidates' shape and surroundings alone.  So a candidate that looks
and stands like personal data is found although it fails a strict pattern,
such as an address with accented letters or a phone number without country
code.  Thresholds on the trees' score are calibrated on documents that the
trees have not seen.

Everything runs as Spark's own functions.  The trees are fitted on the
counts of the few thousand distinct combinations of features.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strict patterns.  Each begins where no shorter start of the same run can match, which keeps long texts linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Generators of candidates: addresses with an at-sign, also a written one, and groups of 7 to 25 digits.
AT, DOT = r"(?:@|\x20?[\[(]at[\])]\x20?)", r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
ADDRESS = rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++{AT}[\p{{L}}\p{{N}}-]++(?:{DOT}[\p{{L}}\p{{N}}-]++)*+"
NUMBER = r"(?<![\p{L}0-9+])[+(]?[0-9](?:[\x20().,/-]{0,2}[0-9]){6,24}+(?![\p{L}0-9])"

#: Words that announce contact or payment data, in the languages served.
CUES = r"(?i)mail|phone|tel|call|fax|mobil|card|cart|kart|tarj|contact|kontakt|addr|adres|\bip\b"
#: Characters of text before a candidate that are searched for such words.
CONTEXT = 32

#: Trees, their depth, the share of a leaf's optimal value that is taken, and the penalty on small leaves.
TREES, DEPTH, RATE, PENALTY = 20, 3, 0.4, 1.0
#: Share of strictly valid candidates that a threshold must reach on documents held back from the trees.
PRECISION = 0.95
#: Elements that share a partial sum.
CHUNK = 128

FEATURES = ["generator", "digits", "last_group", "group_before", "groups", "marks", "cue", "left", "right"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda s, x: s + x)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, found, before, after).

    Places count code points, the end is exclusive.  ``before`` and
    ``after`` are the nearest characters up to the next match.
    """
    def places(state: Column) -> Column:
        found, gaps, lengths, sums = (state[c] for c in ("found", "gaps", "lengths", "sums"))

        def place(match: Column, i: Column) -> Column:
            chunk = F.floor(i / CHUNK).cast("int")
            skipped = total(F.slice(sums, 1, chunk)) + total(F.slice(lengths, chunk * CHUNK + 1, i % CHUNK))
            start = skipped + F.length(F.get(gaps, i))
            return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found"),
                            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
                            F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))

        return F.transform(found, place)

    def summed(state: Column) -> Column:
        lengths = F.zip_with(state["found"], F.slice(state["gaps"], 1, F.size(state["found"])),
                             lambda match, gap: F.length(match) + F.length(gap))
        return let(lengths, lambda sizes: let(F.struct(
            state["found"].alias("found"), state["gaps"].alias("gaps"), sizes.alias("lengths"),
            F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / CHUNK).cast("int")),
                        lambda k: total(F.slice(sizes, k * CHUNK + 1, CHUNK))).alias("sums")), places))

    return let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                        F.split(text, pattern, -1).alias("gaps")), summed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    """Whether all parts between dots are numbers up to 255."""
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))


def passes_luhn(value: Column) -> Column:
    """Whether 13 to 19 digits end in the right check digit."""
    def weighted(digit: Column, i: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(i % 2 == 1, F.when(double > 9, double - 9).otherwise(double)).otherwise(digit.cast("int"))

    number = digits(value)
    return F.length(number).between(13, 19) & (
        total(F.transform(F.split(F.reverse(number), ""), weighted)) % 10 == 0)


def is_phone(value: Column) -> Column:
    return value.startswith("+") & F.length(digits(value)).between(9, 15)


def strict_spans(text: Column) -> Column:
    """Spans of the strict patterns (kind, start, end), by kind in the order email, ip, card, phone, then start."""
    def kind(name: str, needed: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        found = F.filter(matches(text, pattern), lambda m: valid(m["found"]))
        spans = F.transform(found, lambda m: F.struct(F.lit(name).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(text.rlike(needed), spans).otherwise(F.slice(spans_type(), 1, 0))

    return F.concat(kind("email", "@", EMAIL, lambda m: F.lit(True)), kind("ip", r"[0-9]\.[0-9]", IP, is_ip),
                    kind("card", "[0-9]", CARD, passes_luhn), kind("phone", r"\+[0-9]", PHONE, is_phone))


def spans_type() -> Column:
    return F.array(F.struct(F.lit("").alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end")))


def candidates(text: Column) -> Column:
    """Spans that the generators propose, with their features.

    ``valid``: a strict check accepts the candidate or a part of it; ``known``: it is a strict span as a whole.
    """
    def features(generator: int, valid: Callable[[Column], Column], known: Callable[[Column], Column]) -> Callable[[Column], Column]:
        def describe(m: Column) -> Column:
            def groups(found: Column) -> Column:
                size = lambda back: F.coalesce(F.length(F.get(found, F.size(found) - back)), F.lit(0))
                number = F.length(digits(m["found"]))
                side = lambda c: F.when(c.rlike(r"^[\p{L}\p{N}]$"), 2).when(c.rlike(r"^[^\s]$"), 1).otherwise(0)
                return F.struct(
                    m["start"].alias("start"), m["end"].alias("end"), F.lit(generator).alias("generator"),
                    F.when(number < 7, 0).when(number < 9, 1).when(number < 12, 2).when(number < 13, 3)
                    .when(number < 17, 4).otherwise(5).alias("digits"),
                    F.least(size(1), F.lit(5)).alias("last_group"), F.least(size(2), F.lit(5)).alias("group_before"),
                    F.least(F.size(found), F.lit(3)).alias("groups"),
                    F.least(F.regexp_count(m["found"], F.lit(r"[.(]")), F.lit(3)).alias("marks"),
                    m["before"].rlike(CUES).cast("int").alias("cue"),
                    side(F.right(m["before"], F.lit(1))).alias("left"), side(F.left(m["after"], F.lit(1))).alias("right"),
                    valid(m["found"]).alias("valid"), known(m["found"]).alias("known"))

            return let(F.regexp_extract_all(m["found"], F.lit("[0-9]+"), F.lit(0)), groups)

        return describe

    number = lambda m: is_phone(m) | passes_luhn(m) | (m.rlike(rf"^{IP}$") & is_ip(m))
    return F.concat(F.transform(matches(text, ADDRESS), features(
        0, lambda m: m.rlike(EMAIL), lambda m: m.rlike(f"^{EMAIL}$"))),
        F.transform(matches(text, NUMBER), features(1, number, number)))


# ---------------------------------------------------------------- boosted trees

@dataclass
class Split:
    """Rows whose feature is at most ``limit`` go to ``low``, others to ``high``; leaves are numbers."""

    feature: str
    limit: int
    low: Split | float
    high: Split | float

    def value(self, row: dict) -> float:
        side = self.low if row[self.feature] <= self.limit else self.high
        return side.value(row) if isinstance(side, Split) else side

    def column(self, row: Column) -> Column:
        low, high = (s.column(row) if isinstance(s, Split) else F.lit(s) for s in (self.low, self.high))
        return F.when(row[self.feature] <= self.limit, low).otherwise(high)


def grow(rows: list[dict], depth: int) -> Split | float:
    """The tree that lowers the logistic loss most, one split after another (``slope`` and ``curve`` are its derivatives)."""
    slope, curve = (sum(r[c] for r in rows) for c in ("slope", "curve"))
    gain = lambda g, h: g * g / (h + PENALTY)
    best = (1e-6, "", 0)
    for feature in FEATURES if depth else []:
        sums: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for r in rows:
            sums[r[feature]][0] += r["slope"]
            sums[r[feature]][1] += r["curve"]
        g = h = 0.0
        for limit in sorted(sums)[:-1]:
            g, h = g + sums[limit][0], h + sums[limit][1]
            better = gain(g, h) + gain(slope - g, curve - h) - gain(slope, curve)
            best = max(best, (better, feature, limit))
    _, feature, limit = best
    if not feature:
        return RATE * slope / (curve + PENALTY)
    return Split(feature, limit, grow([r for r in rows if r[feature] <= limit], depth - 1),
                 grow([r for r in rows if r[feature] > limit], depth - 1))


@dataclass
class Model:
    """Boosted trees and, by generator, the least score at which a candidate is taken (infinite: none is)."""

    trees: list[Split]
    thresholds: list[float]

    def accepts(self, candidate: Column) -> Column:
        score = sum((tree.column(candidate) for tree in self.trees), F.lit(0.0))
        limit = F.when(candidate["generator"] == 0, self.thresholds[0]).otherwise(self.thresholds[1])
        return score >= limit


def fit_model(counts: list[dict]) -> Model:
    """Trees from counted feature combinations: ``rows``, ``valid`` (how many of them) and ``held`` (kept back)."""
    seen, held = ([dict(r, score=0.0) for r in counts if r["held"] == side] for side in (False, True))
    trees = []
    for _ in range(TREES if seen else 0):
        for r in seen:
            chance = 1 / (1 + math.exp(-r["score"]))
            r["slope"], r["curve"] = r["valid"] - r["rows"] * chance, r["rows"] * chance * (1 - chance)
        tree = grow(seen, DEPTH)
        if not isinstance(tree, Split):
            break
        trees.append(tree)
        for r in (*seen, *held):
            r["score"] += tree.value(r)
    thresholds = []
    for generator in (0, 1):
        threshold, rows, valid = math.inf, 0, 0
        scores: dict[float, list[int]] = defaultdict(lambda: [0, 0])
        for r in held:
            if r["generator"] == generator:
                scores[r["score"]][0] += r["rows"]
                scores[r["score"]][1] += r["valid"]
        for score in sorted(scores, reverse=True):
            rows, valid = rows + scores[score][0], valid + scores[score][1]
            if valid >= PRECISION * (rows + 1):
                threshold = score - 1e-9
        thresholds.append(threshold)
    return Model(trees, thresholds)


def learn(docs: DataFrame) -> Model:
    """The model for a corpus, from all its candidates; every fourth document only calibrates the thresholds."""
    found = docs.select((F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held"),
                        F.inline(candidates(F.coalesce("text", F.lit("")))))
    counts = found.groupBy("held", *FEATURES).agg(F.count("*").alias("rows"), F.count_if("valid").alias("valid"))
    return fit_model(sorted((r.asDict() for r in counts.collect()), key=lambda r: [r[c] for c in ("held", *FEATURES)]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``: an array of (kind, start, end) with every span found in ``text``.

    First come the strict kinds email, ip, card and phone, then ``address``
    and ``number``: candidates that the trees accept though no strict
    pattern describes them as a whole.  They may overlap strict spans.
    Places count code points, the end is exclusive.  Null and empty texts
    have no spans, and repeated rows get the same ones.  An existing
    ``personal`` column is replaced, all others are kept.
    """
    model = learn(docs)
    text = F.coalesce("text", F.lit(""))
    more = F.filter(candidates(text), lambda c: ~c["known"] & model.accepts(c)) if model.trees else None
    spans = strict_spans(text)
    if more is not None:
        spans = F.concat(spans, F.transform(more, lambda c: F.struct(
            F.when(c["generator"] == 0, "address").otherwise("number").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    return docs.withColumn("personal", spans)


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.concat(state["parts"], F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.struct(F.when(span["start"] >= state["at"], new).otherwise(state["parts"]).alias("parts"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(ordered, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
