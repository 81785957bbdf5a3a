import re
from collections import defaultdict

from budgetry.llm.repeats import CUT_WORDS, RUN_WORDS, remove_repeated_passages, sentences
from made_up import made_up_text


def plain_removal(docs):
    """Each text without the sentences of runs that occurred before, by comparing all runs as strings."""
    runs, parts = defaultdict(list), {}
    for doc, text in docs:
        parts[doc] = [(int(a), int(b)) for a, b, _ in zip(*sentences(text), strict=True)]
        words = [len(text[a:b].split()) for a, b in parts[doc]]
        n = len(words)
        for i in range(n):
            for a, b in ([(i, j) for j in range(i, n) if sum(words[i:j + 1]) >= RUN_WORDS][:1]
                         + [(j, i) for j in range(i, -1, -1) if sum(words[j:i + 1]) >= RUN_WORDS][:1]):
                runs[tuple(text[s:e] for s, e in parts[doc][a:b + 1])].append((doc, a, b))
    gone = defaultdict(set)
    for places in runs.values():
        first = min(places)[:2]
        for doc, a, b in places:
            if (doc, a) != first:
                gone[doc].update(range(a, b + 1))
    return {doc: (" ".join(t for i, (s, e) in enumerate(parts[doc]) if i not in gone[doc] for t in text[s:e].split()), len(gone[doc]))
            for doc, text in docs}


def test_equals_the_comparison_of_all_runs(spark):
    passage = made_up_text(99, 55) + "."
    docs = [(i, made_up_text(i, 80) + (" and " + passage + " then " if i % 3 == 0 else " ") + made_up_text(1000 + i, 40)) for i in range(60)]
    docs += [(100, docs[5][1]), (101, passage), (102, made_up_text(7, 20) + " " + made_up_text(8, 20))]
    out = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    expected = plain_removal(docs)
    for r in out:
        assert (" ".join(r.text.split()), r.removed_sentences) == expected[r.doc_id]
    texts = {r.doc_id: r.text for r in out}
    assert texts[0] == docs[0][1] and texts[100] == texts[101] == "" and texts[102] == docs[-1][1]
    middle = " ".join(passage.split()[12:40])
    assert sum(middle in t for t in texts.values()) == 1


def test_sentences_cover_all_words():
    text = "One two. three\nfour Five  six! " + "seven " * 30 + made_up_text(5, 300).lower().replace(".", "")
    parts = [(text[a:b], n) for a, b, n in zip(*sentences(text), strict=True)]
    assert [p for p, _ in parts[:4]] == ["One two.", "three", "four", "Five  six!"]
    assert " ".join(p for p, _ in parts).split() == text.split()
    assert all(len(p.split()) == n <= CUT_WORDS for p, n in parts)


def test_a_passage_goes_at_every_offset_of_plain_lower_case_text(spark):
    plain = lambda seed, words: made_up_text(seed, words).lower().replace(".", "")
    passage = plain(99, 50)
    docs = [(i, f"{plain(i + 100, 40 + i)} {passage} {plain(i + 200, 45)}") for i in range(40)]
    texts = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    middle = " ".join(passage.split()[CUT_WORDS:-CUT_WORDS])
    assert texts[0] == docs[0][1]
    for i, text in docs[1:]:
        assert not set(middle.split()) & set(texts[i].split()) - set(text.replace(passage, "").split())
        assert texts[i].startswith(plain(i + 100, 40 + i)) and texts[i].endswith(plain(i + 200, 45))


def test_columns_of_any_name_stay(spark):
    text = made_up_text(1, 60)
    docs = spark.createDataFrame([(1, text, "a", 7, "x"), (2, text, "b", 8, "y")], "doc_id long, text string, key string, spans int, hash string")
    rows = sorted(tuple(r) for r in remove_repeated_passages(docs).collect())
    assert [(r[0], *r[2:5]) for r in rows] == [(1, "a", 7, "x"), (2, "b", 8, "y")]
    assert rows[0][1] == text and rows[1][1] == ""


def test_odd_documents(odd_documents, no_documents):
    out = remove_repeated_passages(odd_documents)
    assert out.columns == [*odd_documents.columns, "removed_sentences"]
    rows = out.collect()
    assert len(rows) == odd_documents.count()
    clean = [r for r in rows if r.text is None or re.fullmatch(r"\s*|one|x+", r.text or "")]
    assert any(r.text is None for r in clean)
    assert remove_repeated_passages(no_documents).count() == 0
