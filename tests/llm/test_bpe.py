import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from budgetry.llm.bpe import decode_documents, encode_documents, encoder, read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_round_trip_of_odd_documents(odd_documents):
    encoded = encode_documents(odd_documents, PATH)
    for row in decode_documents(encoded, PATH).collect():
        assert row.token_ids == library_ids(row.text)
        assert row.decoded == LIBRARY.decode(row.token_ids, skip_special_tokens=False)
        assert row.shard == "kept"
    one_pass = encode_documents(odd_documents, PATH, decoded=True).select("token_ids", "decoded")
    assert sorted(one_pass.collect()) == sorted(decode_documents(encoded, PATH).select("token_ids", "decoded").collect())


def test_empty_table(no_documents):
    assert decode_documents(encode_documents(no_documents, PATH), PATH).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(), max_size=5) | st.lists(st.text("abethion' 1.,", max_size=60), max_size=5))
def test_encoding_equals_the_library(texts):
    model = encoder(read_definition(PATH))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in model.encode(texts)] == [library_ids(t) for t in texts]


@pytest.mark.parametrize("word", ["the", "thethethe", "nationalization", "z" * 100])
def test_shared_prefixes_do_not_change_a_word(word):
    model = encoder(read_definition(PATH))
    words = {word[:n] for n in range(1, len(word) + 1)}
    for w, ids in model.encode_words(words).items():
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(w)
