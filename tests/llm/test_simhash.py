import random
from collections import Counter

from xxhash import xxh64_intdigest

from budgetry.llm.components import connected_components
from budgetry.llm.simhash import close_links, drop_near_duplicates, fingerprint, group_near_duplicates


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints(odd_texts):
    for text in odd_texts:
        if len(text or "") < 30_000:
            assert fingerprint(text or "", 3) == plain_fingerprint(text)


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(300)}
    center = rng.getrandbits(64)
    for _ in range(400):  # a group far larger than the one that is compared in pairs
        values.add(center ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randint(0, 4)))))
    for v in list(values)[:200]:
        values.add(v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    nodes = [v - (1 << 64) if v >> 63 else v for v in values]
    for bits in (1, 2):
        close = [(a, b) for i, a in enumerate(nodes) for b in nodes[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits]
        links = close_links(spark.createDataFrame([(n,) for n in nodes], "fingerprint long"), bits)
        found = [(r.a, r.b) for r in links.collect()]
        assert set(found) <= set(close) | {(b, a) for a, b in close}
        assert groups(nodes, found) == groups(nodes, close)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    order = rng.sample(range(1000), 1000)
    edges = [*zip(order[:300], order[1:300]), *((order[300], n) for n in order[301:600]), (7, 7)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == groups(nodes, [e for e in edges if e[0] != e[1]])


def test_odd_documents(odd_documents, no_documents):
    rows = group_near_duplicates(odd_documents, 3, 2).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.fingerprint == 0} == {0}
    kept = drop_near_duplicates(odd_documents, 3, 2)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect())[0] == 1 and kept.count() == len({r.component_id for r in rows})
    assert group_near_duplicates(no_documents, 3, 2).count() == drop_near_duplicates(no_documents, 3, 2).count() == 0
