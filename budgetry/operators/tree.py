"""The product tree: its nodes, and resolution of typed report selections into nodes.

Nodes are independent per level: a product groups by name across
classes, and a subproduct key is ``product + '_' + subproduct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.sources.portfolios import by_portfolio, valid_portfolios

LEVELS = [("class", "product_class"), ("product", "product_key"), ("subproduct", "subproduct_key")]

# Typed selections with a special meaning, after deleting spaces.
TOTAL_NAMES = ["all", "allproducts"]
EVERYTHING_NAME = "showmeeverything"


def sum_tree(rows: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums of the given columns for the total and every class, product and subproduct node.

    ``rows`` carry ``product_class``, ``product_key`` and ``subproduct_key``.
    Each level is summed independently, in one aggregate.  Columns: the
    keys, ``level`` (total, class, product, subproduct), ``node``, the sums;
    a sum without any value is NULL.
    """
    columns = [c for _, c in LEVELS]
    grouped = rows.groupingSets([keys, *([*keys, c] for c in columns)], *keys, *columns).agg(
        *[F.sum(s).alias(s) for s in sums], *[F.grouping(c).alias(f"_{level}") for level, c in LEVELS])
    level = F.coalesce(*[F.when(F.col(f"_{level}") == 0, F.lit(level)) for level, _ in LEVELS], F.lit("total"))
    return grouped.select(*keys, level.alias("level"), F.coalesce(*columns, F.lit("all")).alias("node"), *sums)


def with_tree_keys(rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Rows by portfolio and scenario with their portfolio's tree keys; rows of invalid portfolios drop out."""
    catalog = valid_portfolios(portfolios).select("portfolio_id", *[c for _, c in LEVELS])
    return rows.transform(by_portfolio, catalog)


def tree_members(portfolios: DataFrame) -> DataFrame:
    """(portfolio_id, level, node) for the class, product and subproduct node of each valid portfolio."""
    valid = valid_portfolios(portfolios)
    return valid.select(
        "portfolio_id",
        F.inline(F.array(*[
            F.struct(F.lit(level).alias("level"), F.col(c).alias("node")) for level, c in LEVELS
        ])),
    )


def product_tree_listing(portfolios: DataFrame) -> DataFrame:
    """Distinct nodes on each level, sorted by level and name, with the number of valid portfolios under each."""
    return (tree_members(portfolios).groupBy("level", "node").agg(F.count(F.lit(1)).alias("portfolios"))
            .orderBy("level", "node"))


def node_lookup(portfolios: DataFrame) -> DataFrame:
    """Which (level, node) a typed name resolves to: ``(name, level, node)``.

    A plain name resolves to the first level it matches exactly, in class,
    product, subproduct order.  ``all`` / ``allproducts`` give the total and
    ``showmeeverything`` every class, product and subproduct node.
    """
    nodes = tree_members(portfolios).select("level", "node").distinct()
    priority = (F.when(F.col("level") == "class", 1).when(F.col("level") == "product", 2).otherwise(3))
    first_match = Window.partitionBy("name")
    plain = (
        nodes.withColumn("name", F.col("node")).withColumn("priority", priority)
        .withColumn("best", F.min("priority").over(first_match))
        .where(F.col("priority") == F.col("best"))
        .select("name", "level", "node")
    )
    everything = nodes.select(F.lit(EVERYTHING_NAME).alias("name"), "level", "node")
    spark = portfolios.sparkSession
    total = spark.createDataFrame([(n, "total", "all") for n in TOTAL_NAMES], "name string, level string, node string")
    return plain.unionByName(everything).unionByName(total)


def selection_names(requests: DataFrame) -> DataFrame:
    """One row per request and typed name: spaces deleted, split on commas."""
    return requests.select(
        "request_id",
        F.explode(F.split(F.regexp_replace(F.col("selection"), " ", ""), ",")).alias("name"),
    ).where(F.col("name") != "")


def select_nodes(requests: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Resolve each typed report selection into the distinct tree nodes it names."""
    names = selection_names(requests).distinct()
    asks_all = names.where(F.col("name") == EVERYTHING_NAME).select("request_id")
    nodes = tree_members(portfolios).select("level", "node").distinct()
    # Requests for everything need no other names but the total's, so their many rows are distinct as they come.
    named = names.where(F.col("name") != EVERYTHING_NAME).join(
        asks_all.withColumn("everything", F.lit(True)), "request_id", "left")
    answers = named.join(node_lookup(portfolios), "name").where(F.col("everything").isNull() | (F.col("level") == "total"))
    return answers.select("request_id", "level", "node").distinct().unionByName(asks_all.crossJoin(nodes))
