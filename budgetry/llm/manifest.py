"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each row.

Rows form one hash tree per group (for example a source), and the groups'
roots form the tree above them.  Every sixteen consecutive nodes of a level
are hashed into one of the next.  A row's witness holds, level by level,
the digests before and after it among those hashed together, so anybody can
recompute the root from one row and its witness.

Leaves are appended to a block one after another.  When a run of sixteen is
complete, the witnesses of all leaves below it are extended by their
siblings in the run.  Blocks of 4,096 aligned leaves are built in parallel;
their roots are appended to further blocks in the same way.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetry.sources.tables import materialize

FANOUT = 16
#: Levels of the tree that one block covers.
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS

WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
NODE = T.StructType([T.StructField("tree", T.StringType()), T.StructField("place", T.LongType()),
                     T.StructField("total", T.LongType()), T.StructField("digest", T.StringType())])

Step = tuple[str, str]


def row_digest(*columns: Column) -> Column:
    """Sha256 (hex) of a row: each value as its UTF-8 length, a colon and itself; a dash for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


class Block:
    """A hash tree that grows by appending; ``witnesses`` holds what is known of each leaf's witness so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[Step]] = []
        self.open: list[list[tuple[str, range]]] = [[] for _ in range(BLOCK_LEVELS + 1)]  # by level: nodes without a parent

    def append(self, digest: str) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append([])
        self.add(0, digest, range(leaf, leaf + 1))

    def add(self, level: int, digest: str, leaves: range) -> None:
        self.open[level].append((digest, leaves))
        if len(self.open[level]) == FANOUT:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hash the open run of a level and extend the witnesses of the leaves below it."""
        run, self.open[level] = self.open[level], []
        text = "".join([digest for digest, _ in run])
        at = 0
        for digest, leaves in run:
            step = (text[:at], text[at + len(digest):])
            at += len(digest)
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        parent = hashlib.sha256(text.encode()).hexdigest()
        self.add(level + 1, parent, range(run[0][1].start, run[-1][1].stop))

    def finish(self, total: int) -> str:
        """The block's root, where ``total`` leaves are in the whole tree: shorter last runs are complete now."""
        level = 0
        while level < BLOCK_LEVELS and FANOUT ** level < total:
            if self.open[level]:
                self.complete(level)
            level += 1
        return self.open[level][0][0]


def grown(nodes: pa.Table) -> tuple[Block, str]:
    """The block of some nodes in order, and its root."""
    block = Block()
    for digest in nodes.column("digest").to_pylist():
        block.append(digest)
    return block, block.finish(nodes.column("total")[0].as_py())


def block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as nodes of the next tree."""
    def root(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        tree, place, total = (group.column(c)[0].as_py() for c in ("tree", "place", "total"))
        row = (tree, place // BLOCK, -(-total // BLOCK), grown(group)[1])
        return pa.table([[value] for value in row], schema=pa.schema(
            [("tree", pa.string()), ("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string())]))

    return nodes.select(*NODE.names).groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(root, NODE)


def with_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``roots`` and ``witness`` to the nodes; ``above`` has them for the root of each block (tree, place)."""
    schema = T.StructType([*nodes.schema, T.StructField("roots", T.ArrayType(T.StringType())), T.StructField("witness", WITNESS)])

    def extend(group: pa.Table, higher: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        rest = [(s["before"], s["after"]) for s in higher.column("witness")[0].as_py()]
        witnesses = [own + rest for own in grown(group)[0].witnesses]
        ends = list(accumulate(map(len, witnesses), initial=0))
        sides = [pa.array([step[i] for witness in witnesses for step in witness], pa.string()) for i in (0, 1)]
        steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, names=["before", "after"]))
        roots = pa.array([higher.column("roots")[0].as_py()] * len(group), pa.list_(pa.string()))
        return group.append_column("roots", roots).append_column("witness", steps)

    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.cogroup(above.select("tree", "place", "roots", "witness").groupBy("tree", "place")).applyInArrow(extend, schema)


def above_blocks(nodes: DataFrame) -> DataFrame:
    """(tree, place, roots, witness) of every block's root; ``roots`` holds its tree's root."""
    blocks = materialize(block_roots(nodes))
    if blocks.where("total > 1").isEmpty():
        return blocks.select("tree", "place", F.array("digest").alias("roots"), F.array().cast(WITNESS).alias("witness"))
    return materialize(with_witnesses(blocks, above_blocks(blocks)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0 within each ``tree``) and ``total`` (rows of the tree), without one task per tree.

    Rows are sorted over all tasks and stored; the few counts by tree and
    task then give each row its place.
    """
    placed = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("position", F.monotonically_increasing_id())
    ).withColumn("task", F.shiftright("position", 33))
    by_task = placed.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("position").alias("first"))
    starts = by_task.selectExpr(
        "tree", "task", "first", "sum(rows) OVER (PARTITION BY tree) AS total",
        "sum(rows) OVER (PARTITION BY tree ORDER BY task) - rows AS before")
    return placed.join(starts, ["tree", "task"]).withColumn("place", F.expr("before + position - first")).drop(
        "task", "position", "first", "before")


def dataset_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``subroot`` (the group's root), ``root`` (the dataset's) and ``witness`` to rows with a ``leaf`` digest.

    Within a group the leaves ascend by ``order`` (null first; equal ones by
    digest, so repeated rows are leaves of their own).  Groups ascend by
    their UTF-8 bytes, null first.  ``witness`` is an array of (before,
    after): the joined digests on both sides, from the leaf's level up to
    the root.  Other columns are kept.  An empty table stays empty.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = numbered(leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), F.col(order).alias("order"),
                                   F.struct(*kept).alias("row")), ["order", "digest"]).drop("order")
    above = above_blocks(nodes)
    groups = above.groupBy("tree").agg(F.first(F.col("roots")[0]).alias("digest"))
    groups = numbered(groups.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group")), ["group"])
    top = with_witnesses(groups, above_blocks(groups)).select(
        F.col("group").alias("tree"), F.col("roots").alias("top"), F.col("witness").alias("last_steps"))
    above = above.join(top, "tree").select(
        "tree", "place", F.concat("roots", "top").alias("roots"), F.concat("witness", "last_steps").alias("witness"))
    return with_witnesses(nodes, above).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "witness")


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """Sha256 (hex) of all digests of a witness, from the leaf's level up, left to right."""
    joined = F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")
    return F.sha2(joined.cast("binary"), 256)
