"""The manifest against a plain hash tree built level by level."""

from hashlib import sha256

from pyspark.sql import functions as F

from budgetry.llm.manifest import dataset_manifest, folded_root, row_digest, witness_digest


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from its own level upwards."""
    siblings, below, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        parents, leaves = [], []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    siblings[leaf] += run[:i] + run[i + 1:]
            parents.append(hashed(*run))
            leaves.append([leaf for own in below[start:start + 16] for leaf in own])
        level, below = parents, leaves
    return level[0], siblings


def manifest(docs):
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    found = dataset_manifest(leaves, "source", "doc_id")
    return found.select("*", witness_digest(F.col("witness")).alias("proof"), folded_root(F.col("leaf"), F.col("witness")).alias("folded"))


def check(rows: list[tuple], found: list) -> None:
    trees: dict = {}
    for source, doc_id, text in rows:
        leaf = hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))
        trees.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([leaf for _, leaf in sorted(trees[s])]) for s in order}
    root, above = plain_tree([built[s][0] for s in order])
    expected = sorted((leaf, built[s][0], root, hashed(*built[s][1][i], *above[k]), root)
                      for k, s in enumerate(order) for i, (_, leaf) in enumerate(sorted(trees[s])))
    assert sorted((r.leaf, r.subroot, r.root, r.proof, r.folded) for r in found) == expected


def test_trees_of_all_shapes(spark):
    """One group over several blocks, with a last run of a single leaf; others of 1, 16 and 17 rows."""
    sizes = {"many": 2 * 4096 + 1, "one": 1, "run": 16, "more": 17, None: 3, "é": 2, "": 5}
    rows = [(s, i * 7, f"text {i} é") for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], "source string, doc_id long, text string").repartition(5)
    check(rows, manifest(docs).collect())


def test_odd_documents(odd_documents, odd_texts):
    """Null ids and texts, repeated rows, and columns named like the manifest's own."""
    docs = odd_documents.withColumnsRenamed({"lang": "source", "shard": "tree"}).withColumn("place", F.lit(1)).withColumn("root", F.lit("x"))
    found = manifest(docs).collect()
    check([(r.source, r.doc_id, r.text) for r in docs.collect()], found)
    assert {(r.tree, r.place) for r in found} == {("kept", 1)}


def test_changed_row_fails(spark):
    docs = spark.createDataFrame([("a", i, f"Text {i}") for i in range(40)], "source string, doc_id long, text string")
    found = manifest(docs).withColumn("wrong", folded_root(row_digest(F.col("doc_id"), F.lower("text")), F.col("witness")))
    assert found.where("wrong = root OR folded != root").isEmpty()


def test_empty_table(no_documents):
    assert manifest(no_documents.withColumnRenamed("lang", "source")).count() == 0
