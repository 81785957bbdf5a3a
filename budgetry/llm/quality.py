"""Quality rules for texts, with cutoffs that provably reject few good documents.

Text measures are computed with Spark's own functions.  For every stratum
(for example a language) each rule tries a fixed list of cutoffs on
labelled documents: a cutoff is allowed if the exact binomial bound on the
share of good documents it rejects is below the allowed risk, at a
confidence that is divided by the number of all tests made (Bonferroni).
The strictest allowed cutoff of each rule applies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetry.llm.texts import free_name
from budgetry.sources.tables import materialize

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition counts.
WINDOW = 8

#: The cutoffs that each rule may use, strictest first; a document above the cutoff is rejected.
CUTOFFS: dict[str, list[float]] = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.25],
    "mean_word_length": [6.0, 6.5, 7.0, 8.0, 10.0, 15.0],
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a ``WINDOW``-word window that occurs twice or more, first occurrences included.

    Windows are compared by a 64-bit hash.  Only texts with a repeated
    window sort them; the covered words are then the gaps between the
    repeated windows' starts, each counted up to the window's length.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def of_windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, repeated))

    def of_words(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1))
        return let(F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, WINDOW))), of_windows)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), of_words))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words (long) of the whole text.

    A null text counts as empty and has zeros everywhere.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(F.array_remove(F.split(text, SEPARATORS, -1), ""), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words")))
    of_words, of_lines = (free_name(c, docs.columns) for c in ("measured", "line_counts"))
    return (
        docs.withColumn(of_words, measured)
        .withColumn(of_lines, let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))))
        .withColumns({c: F.col(of_lines)[c].cast("long") for c in ("n_lines", "n_dup_lines")})
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumns({c: F.col(of_words)[c].cast("long") for c in ("n_words", "word_chars", "n_repeat_words")})
        .drop(of_words, of_lines)
    )


def rule_values() -> dict[str, Column]:
    """The rules' statistics from the text measures; higher is worse."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
    }


def log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by 8 (error below 1e-12 for x >= 1)."""
    shift = sum((F.log(x + i) for i in range(1, 8)), F.log(x))
    y = x + 8
    return ((y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
            - shift)


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """P(at most ``failures`` of ``trials``) at the given rate, for failures below their expected number.

    Terms fall from the last one downwards, so the sum stops after eight
    standard deviations, where the rest is below double precision.
    """
    k, n = failures.cast("double"), trials.cast("double")
    first = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
                  + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    terms = F.least(failures, (8 * F.sqrt(n) + 50).cast("long"))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def step(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i) * (1 - rate) / ((n - k + i + 1) * rate)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), terms), start, step, lambda s: s["sum"])


def risk_controlled_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, risk: float,
                            doubt: float) -> DataFrame:
    """One row per stratum with each rule's cutoff (null: the rule rejects nothing there).

    With probability 1 - ``doubt``, the rules together reject at most a
    share ``risk`` of the good documents (label ``quality`` 1) of every
    stratum.  Strata with too few labelled documents get no cutoffs.
    """
    values = rule_values()
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id")
    counts = materialize(good.groupBy(F.coalesce(stratum, F.lit("")).alias("stratum")).agg(
        F.count("*").alias("good"),
        *(F.count_if(values[rule] > c).alias(f"{rule}_{i}") for rule, cs in CUTOFFS.items() for i, c in enumerate(cs)),
    ))
    tests = max(1, counts.count()) * sum(map(len, CUTOFFS.values()))
    rate = risk / len(CUTOFFS)

    def allowed(rejected: Column) -> Column:
        return (rejected < F.col("good") * rate) & (binomial_tail(rejected, F.col("good"), rate) <= doubt / tests)

    return counts.select("stratum", *(
        F.coalesce(*(F.when(allowed(F.col(f"{rule}_{i}")), F.lit(c)) for i, c in enumerate(cs))).alias(f"{rule}_cutoff")
        for rule, cs in CUTOFFS.items()))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.04,
                  doubt: float = 0.05) -> DataFrame:
    """Add the text measures and ``rejected_by`` (array of the rules that reject the document, often empty).

    ``docs`` needs doc_id, text and the stratum column; the text is not
    returned.  ``labels`` has doc_id and quality (1: good).
    """
    measured = materialize(text_measures(docs).drop("text"))
    cutoffs = materialize(risk_controlled_cutoffs(measured, labels, stratum, risk, doubt))
    names = {c: free_name(c, measured.columns) for c in cutoffs.columns}
    broken = [F.when(value > F.col(names[f"{rule}_cutoff"]), F.lit(rule)) for rule, value in rule_values().items()]
    return (
        measured.withColumn(names["stratum"], F.coalesce(stratum, F.lit("")))
        .join(cutoffs.withColumnsRenamed(names), names["stratum"], "left")
        .withColumn("rejected_by", F.array_compact(F.array(*broken)))
        .drop(*names.values())
    )
