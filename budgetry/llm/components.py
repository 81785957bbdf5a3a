"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a and b); component is its smallest node.

    Alternates two steps until nothing changes: each node's larger
    neighbours are linked to its smallest one, then its smaller neighbours
    are.  Links only shrink to stars, so no step makes more rows than there
    are edges.  Each round's links are stored, and the number of rounds
    grows with the logarithm of the longest chain.
    """
    links = materialize(_stars(edges.where("a != b"), both=True))
    state = None
    while (now := _state(links)) != state:
        state = now
        links = materialize(_stars(_stars(links, both=False), both=True))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """One step: (a, b) links with a > b.

    ``both``: every node looks at all its neighbours and links the larger
    ones to the smallest; else it looks at the smaller ones only and links
    them, and itself, to the smallest.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.unionByName(turned)
    sides = sides if both else sides.where("a > b")
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    found = sides.join(least, "a")
    if both:
        found = found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        found = found.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return found.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
