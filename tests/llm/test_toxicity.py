from pyspark.sql import functions as F

from budgetry.llm.toxicity import Lexicon, clause_grammar, offences, score_toxicity
from made_up import made_up_text

# The insults below are listed words or invented ones.


def test_grammar_marks_clauses():
    lexicon, grammar = Lexicon(["zorkan", "blurf*"]), clause_grammar()
    found = lambda text: offences(text, lexicon, grammar)
    assert found("You absolute idiot!") == {"insult aimed"}
    assert found("That is trash.") == {"insult"}
    assert found("He is not an idiot.") == {"insult denied aimed"}
    assert found("Not here. An idiot") == {"insult"}
    assert found("She said you are a moron") == {"insult reported aimed"}
    assert found("I will kill you") == {"threat aimed"}
    assert found("I will hurt and not kill you") == {"threat aimed", "threat denied aimed"}
    assert found("I will kill it. You see") == set()
    assert found("you I will kill") == {"threat aimed"}
    assert found("Kill the process") == found("") == set()
    assert found("a zorkan here") == found("so blurfish") == {"insult"}


def test_learns_unknown_insults_on_held_out_texts(spark):
    invented = ["zorka", "blimfa", "quendo"]
    rows = []
    for i in range(1200):
        words = made_up_text(i, 60).split()
        toxic = int(i % 4 == 0)
        if toxic:
            words.insert(i % 50, invented[i % 3])
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    held = scored.join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id % 5 = 0").collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in held)


def test_odd_documents(odd_documents, no_documents):
    labels = odd_documents.select("doc_id", F.lit(0).alias("toxic"))
    for learn in (True, False):
        rows = score_toxicity(odd_documents, labels, F.lit(learn)).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.toxicity < 0.5 for r in rows)
    assert score_toxicity(no_documents, labels, F.lit(True)).count() == 0
