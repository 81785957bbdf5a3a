"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report or none.  Small
transducers rewrite the symbols of a clause one after another: one marks
offences that are negated, one those in reported speech, one those aimed at
somebody.  They are composed into a single machine that reads a text once.
What comes out are marked offences, and each kind of them has a weight
learned from labelled documents.  Insults are learned as well: words, or
beginnings of words, that set toxic documents apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from budgetry.llm.texts import with_text_columns
from budgetry.sources.tables import materialize

#: Labelled documents that the grammar learns from at most (those with the smallest hashed ids).
MOST_LABELLED = 12_000
#: Lengths of word beginnings that can be learned as insults.
STEMS = (4, 5, 6)
#: Words that a worker keeps with their symbols.
KEPT_WORDS = 1_000_000

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_WORD = re.compile(r"[^\W\d_]+|[.!?;:\n]")

#: General words of each symbol in the languages served.
INSULTS = "idiot idiots moron morons stupid pathetic worthless scum loser losers trash clown disgusting imbecile jerk " \
          "connard salaud crétin arschloch dummkopf trottel gilipollas cabrón imbécil"
THREATS = "kill hurt destroy murder stab shoot strangle tuer frapper détruire töten umbringen verletzen matar herir"
TARGETS = "you your yours u he she they them him her tu vous toi il elle ils du dich dir ihr sie er tú usted ustedes él ella"
NEGATIONS = "not never no isn aren don doesn didn ne pas jamais nicht kein keine nie nunca jamás"
REPORTS = "said says say quote quoted wrote writes claimed called dit écrit sagte sagt schrieb dijo dice escribió"

Arc = tuple[int, str]


@dataclass
class Transducer:
    """A deterministic machine: (state, symbol) gives (next state, symbol out); other symbols pass in place."""

    arcs: dict[Arc, Arc] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> Arc:
        return self.arcs.get((state, symbol), (state, symbol))


def marking(cues: str, mark: str, reach: int, offences: list[str]) -> Transducer:
    """Marks offences up to ``reach`` words after a cue (0: until the clause ends)."""
    arcs: dict[Arc, Arc] = {}
    for state in range(max(reach, 1) + 1):
        later = max(0, state - 1) if reach else state
        arcs |= {(state, s): (later, s) for s in ("other", "target", "negation", "report")}
        arcs |= {(state, s): (later, s + mark if state else s) for s in offences}
        arcs[state, cues] = (max(reach, 1), cues)
        arcs[state, "end"] = (0, "end")
    return Transducer(arcs)


def aiming(offences: list[str]) -> Transducer:
    """Marks offences after a target in the clause, and threats before one too.

    Threats without a target so far are held (as bits of the state, less 1).
    The next target gives all of them at once, aimed and joined by "|".
    """
    arcs = marking("target", " aimed", 0, offences).arcs
    threats = [s for s in offences if s.startswith("threat")]
    for held in range(1 << len(threats)):
        state = held + 1 if held else 0
        arcs |= {(state, s): ((held | 1 << i) + 1, s) for i, s in enumerate(threats)}
        if held:
            arcs[state, "target"] = (1, "|".join(s + " aimed" for i, s in enumerate(threats) if held >> i & 1))
            arcs[state, "end"] = (0, "end")
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer, symbols: list[str]) -> Transducer:
    """One machine that does what ``second`` does with the output of ``first``."""
    states, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        a, b = pair = todo.pop()
        for symbol in symbols:
            next_a, middle = first.step(a, symbol)
            next_b, out = second.step(b, middle)
            if (next_a, next_b) not in states:
                states[next_a, next_b] = len(states)
                todo.append((next_a, next_b))
            arcs[states[pair], symbol] = (states[next_a, next_b], out)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """Negation (within three words), then reported speech (until the clause ends), then targets (in the same clause)."""
    symbols = ["insult", "threat", "target", "negation", "report", "other", "end"]
    offences = ["insult", "threat"]
    denied = [*offences, *(s + " denied" for s in offences)]
    reported = [*denied, *(s + " reported" for s in denied)]
    machine = compose(marking("negation", " denied", 3, offences), marking("report", " reported", 0, denied), symbols)
    return compose(machine, aiming(reported), symbols)


class Lexicon(dict):
    """Symbols of lower-case words; unknown words are looked up once and kept."""

    def __init__(self, learned: list[str]) -> None:
        super().__init__()
        self.stems = {s[:-1] for s in learned if s.endswith("*")}
        lists = (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS))
        self.given = {w: symbol for symbol, words in lists for w in words.split()}
        self.given |= {w: "insult" for w in learned if not w.endswith("*")}

    def __missing__(self, word: str) -> str:
        symbol = self.given.get(word) or ("insult" if any(word[:n] in self.stems for n in STEMS) else "other")
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = symbol
        return symbol


def offences(text: str, lexicon: Lexicon, grammar: Transducer) -> set[str]:
    """The kinds of offences that the grammar finds in a text.  Threats count only if aimed at somebody."""
    lower = text.lower()
    if {"insult", "threat"}.isdisjoint(map(lexicon.__getitem__, set(WORD.findall(lower)))):
        return set()
    found, state = set(), 0
    for word in CLAUSE_WORD.findall(lower):
        state, out = grammar.step(state, lexicon[word] if word[0].isalpha() else "end")
        if out.startswith("insult") or out.startswith("threat") and "aimed" in out:
            found.update(out.split("|"))
    return found


def word_features(text: str) -> list[str]:
    """The distinct words of a text and their beginnings (marked by an asterisk)."""
    words = set(WORD.findall(text.lower()))
    return [*words, *{w[:n] + "*" for w in words for n in STEMS if len(w) >= n}]


def family(text: str) -> int:
    """The same number for most near copies of a text: its smallest hash of three words in a row."""
    words = text.encode().lower().split()
    runs = zip(words, words[1:], words[2:], strict=False)
    return min((xxh64_intdigest(b" ".join(r)) for r in runs), default=xxh64_intdigest(b" ".join(words))) >> 1


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """At most ``MOST_LABELLED`` documents with text and toxic (0 or 1), one of each family of near copies."""
    chosen = labels.where(learn_from & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id")).limit(MOST_LABELLED)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = [T.StructField("family", T.LongType()), T.StructField("features", T.ArrayType(T.StringType()))]

    def compute():
        return lambda texts: [pa.array([family(t) for t in texts], pa.int64()),
                              pa.array([word_features(t) for t in texts], pa.list_(pa.string()))]

    stored = materialize(with_text_columns(known, fields, compute))
    first = stored.groupBy("family", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return stored.join(F.broadcast(first), ["family", "toxic", "doc_id"])


def learn_insults(sample: DataFrame) -> list[str]:
    """Words and stems that mark toxic documents.

    Candidates occur almost only in toxic documents, more often than chance
    allows for as many words as were looked at.  Of these, the one that
    explains most toxic documents is taken again and again, until what is
    left explains none; so words that merely accompany an insult are not.
    """
    totals = dict(sample.groupBy("toxic").count().collect())
    if not totals.get(1) or not totals.get(0):
        return []
    share = totals[1] / (totals[0] + totals[1])
    words = sample.select("doc_id", "toxic", F.explode("features").alias("feature"))
    counts = materialize(words.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    needed = math.log(max(2, counts.where("toxic > 1").count())) + 2
    ratio = F.col("toxic") / F.col("all")
    surprise = F.col("toxic") * F.log(ratio / share) + F.when(ratio < 1, (F.col("all") - F.col("toxic")) * F.log(
        (1 - ratio) / (1 - share))).otherwise(0.0)
    likely = counts.where((ratio >= 0.95) & (surprise > needed)).select("feature")
    marked = words.where("toxic = 1").join(likely, "feature").groupBy("doc_id").agg(F.collect_set("feature"))
    documents = {doc: set(features) for doc, features in marked.collect()}
    learned = []
    while documents:
        (feature, explained), = Counter(sorted(f for fs in documents.values() for f in fs)).most_common(1)
        if explained < 2:
            break
        learned.append(feature)
        documents = {doc: fs for doc, fs in documents.items() if feature not in fs}
    return learned


def found_offences(docs: DataFrame, learned: list[str]) -> DataFrame:
    """Add ``offences`` (array of kinds) to the documents."""
    def compute():
        lexicon, grammar = Lexicon(learned), clause_grammar()
        return lambda texts: [pa.array([sorted(offences(t, lexicon, grammar)) for t in texts], pa.list_(pa.string()))]

    return with_text_columns(docs, [T.StructField("offences", T.ArrayType(T.StringType()))], compute)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """Add ``offences`` and ``toxicity`` (0 to 1): the chance that the label ``toxic`` is 1.

    ``labels`` has doc_id and toxic; only its rows for which ``learn_from``
    holds are used.  Each kind of offence weighs as often as documents with
    it were toxic; a document's weight is that of its worst kind.  Null and
    empty texts have no offences and score as documents without any do.
    Without labels, the weights are those given for the kinds.
    """
    sample = labelled_sample(docs, labels, learn_from)
    learned = learn_insults(sample)
    seen = found_offences(sample.select("toxic", "text"), learned).select(
        "toxic", F.explode(F.when(F.size("offences") > 0, F.col("offences")).otherwise(F.array(F.lit("none")))).alias("kind"))
    counts = {kind: (toxic, every) for kind, toxic, every in seen.groupBy("kind").agg(F.sum("toxic"), F.count("*")).collect()}

    def weight(kind: str) -> float:
        given = 0.02 if kind == "none" else 0.35 if "denied" in kind or "reported" in kind else 0.8
        toxic, every = counts.get(kind, (0, 0))
        return (toxic + 2 * given) / (every + 2)

    kinds = sorted({"none", *(o + d + r + a for o in ("insult", "threat") for d in ("", " denied")
                              for r in ("", " reported") for a in ("", " aimed"))})
    weights = F.create_map(*(F.lit(x) for kind in kinds for x in (kind, weight(kind))))
    scored = found_offences(docs.drop("toxicity"), learned)
    worst = F.array_max(F.transform("offences", lambda kind: weights[kind]))
    return scored.withColumn("toxicity", F.coalesce(worst, F.lit(weight("none"))))
