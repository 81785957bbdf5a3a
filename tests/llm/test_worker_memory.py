from budgetry.llm import texts


def test_operators_free_what_others_kept(monkeypatch):
    monkeypatch.setattr(texts, "kept_in_worker", {"one": [1], "two": [2]})
    texts.make_room("two")
    assert texts.kept_in_worker == {"two": [2]}
