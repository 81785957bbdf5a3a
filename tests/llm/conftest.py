"""Documents made up for the tests: odd rows that every text operator must handle."""

import pytest

from made_up import made_up_text


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, very long and non-Latin texts."""
    same = made_up_text(1, 120)
    return [None, "", "  \n\t ", "one", same, same, made_up_text(2, 40_000), "word " * 5000, "ΑΣ ΣΑΣ 日本語 😀 é ſK İ",
            "a|b <|endoftext|> \x1c\x85 it's DON'T 123 x", "x" * 3000, made_up_text(3, 60) + "\n" + made_up_text(3, 60)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents with a missing and a repeated doc_id and columns that operators also produce."""
    rows = [(None if i == 3 else 5 if i == 6 else i, t, None if i % 3 else "en", "kept") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, shard string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
