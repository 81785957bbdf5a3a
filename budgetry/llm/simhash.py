"""SimHash near-duplicates: fingerprints that differ in few bits share blocks of bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from budgetry.llm.components import connected_components
from budgetry.llm.texts import with_text_columns
from budgetry.sources.tables import materialize

#: Blocks that a fingerprint is cut into beyond the number of bits that may differ.
SPARE_BLOCKS = 3
#: Fingerprints that are compared in pairs because they share blocks; larger groups are linked through midpoints.
MOST_PAIRED = 64
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The text's 64-bit SimHash over runs of ``shingle`` words (A-Z in lower case), as a signed number."""
    words = text.encode().lower().split()  # splits at the ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in
                       zip(starts, (ends[shingle - 1:] - 1).tolist() or [len(joined)], strict=False)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Add ``fingerprint`` (long); a text without words has fingerprint 0."""
    def compute():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]

    return with_text_columns(docs, [T.StructField("fingerprint", T.LongType())], compute)


def block_masks(max_bits: int) -> list[int]:
    """Bit masks such that two fingerprints within ``max_bits`` agree on all bits of one mask at least."""
    blocks = max_bits + SPARE_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, SPARE_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` (1 or 2) of each other.

    Fingerprints that agree on enough blocks are joined and their distance
    is checked.  Where more than ``MOST_PAIRED`` agree, pairs would grow
    with the square of the group; there each fingerprint instead names all
    values one bit away from it.  Two fingerprints are within two bits
    exactly if they name a common value, and at most 65 can name the same
    one, so these groups stay small however many near copies there are.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for i, m in enumerate(block_masks(max_bits))]
    blocks = materialize(prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", "key.mask", "key.bits"))
    sizes = blocks.groupBy("mask", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(blocks.join(sizes, ["mask", "bits"]))

    few = shared.where(F.col("size") <= MOST_PAIRED)
    one, two = few.withColumnRenamed("fingerprint", "a"), few.drop("size").withColumnRenamed("fingerprint", "b")
    pairs = one.join(two, ["mask", "bits"]).where(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")

    many = shared.where(F.col("size") > MOST_PAIRED).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    named = many.select("fingerprint", F.explode(flips).alias("flip")).groupBy(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(F.collect_set("fingerprint").alias("all"))
    if max_bits == 1:
        named = named.where(F.array_contains("all", F.col("value"))).withColumn("b", F.col("value"))
    else:
        named = named.withColumn("b", F.array_min("all"))
    stars = named.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a != b")
    return pairs.unionByName(stars).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest doc_id reachable over fingerprints that are close.

    Documents without words share fingerprint 0 and are linked like any
    others.  Equal fingerprints meet once, however many documents have
    them.  The text is not returned.
    """
    prints = materialize(with_fingerprints(docs, shingle).drop("text", "component_id"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(joined.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint")


def hexadecimal(value: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The documents without near-duplicates: the row with the smallest doc_id of each group stays.

    Of repeated rows with that doc_id, one stays; rows without a doc_id are
    kept only if no other row of their group has one.
    """
    row = F.monotonically_increasing_id()
    numbered = materialize(docs.withColumn("row_number_", row))
    groups = group_near_duplicates(numbered.select("doc_id", "text", "row_number_"), shingle, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_number_")).alias("first")
    chosen = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(first)
    return numbered.join(chosen.select(F.col("first.row_number_").alias("row_number_")), "row_number_", "left_semi").drop(
        "row_number_")
