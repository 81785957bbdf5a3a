import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from budgetry.llm.packing import WindowPacker, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_lies_in_one_piece(odd_documents):
    library = Tokenizer.from_file(PATH)
    pieces = pack_documents(odd_documents, PATH, 256, 1).collect()
    whole = defaultdict(list)
    windows = defaultdict(list)
    for p in pieces:
        whole[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.ids) // 4 > 0
    expected = sorted((r.doc_id or -1, [*library.encode(r.text or "", add_special_tokens=False).ids, 1])
                      for r in odd_documents.collect())
    assert sum(len(ids) for _, ids in expected) == sum(p.length for p in pieces)
    seen = {(doc or -1, tuple(i for _, ids in sorted(parts) for i in ids)) for (doc, _), parts in whole.items()}
    single = [(d, tuple(ids)) for d, ids in expected if sum(e == (d, ids) for e in expected) == 1]
    assert set(single) <= seen
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_one_window_at_most_is_padded():
    rng = np.random.default_rng(3)
    packer = WindowPacker(100)
    lengths = rng.integers(1, 180, 3000)
    for i, n in enumerate(lengths):
        packer.add(i, bytes(4 * int(n)))
    packer.close()
    fills = [sum(len(p[2]) // 4 for p in w) for w in packer.closed]
    assert sum(fills) == lengths.sum()
    assert sum(f < 100 for f in fills) <= 1 + 3000 // 1024


def test_level_with_the_least_sum_of_squares():
    packer = WindowPacker(10)
    packer.counts[[3, 6]] = [4, 1]
    before = (packer.counts ** 2).sum()

    def after(level, length):
        counts = packer.counts.copy()
        counts[level] -= level > 0
        counts[level + length] += level + length < 10
        return (counts ** 2).sum() - before

    for length in range(1, 10):
        allowed = [h for h in (0, 3, 6) if h + length <= 10]
        assert after(packer.best_level(length), length) == min(after(h, length) for h in allowed)


def test_empty_table(no_documents):
    assert pack_documents(no_documents, PATH, 256, 1).count() == 0
