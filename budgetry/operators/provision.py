"""Credit provision rates: default probability, loss given default and expected loss.

Default probability of a risk bucket is the product of smoothed netflow
rates from that bucket down to the last of the first 13 sheet rows.
Loans and overdrafts smooth with a 12-month trailing mean; cards use the
month's own rate.  All of it is windows and grouped products keyed by
(portfolio, scenario, month): no recursion.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.sources.cells import KEY, member_values
from budgetry.sources.portfolios import of_class
from budgetry.sources.tables import Inputs, stage

PD_DEPTH = 13
FIRST_PROVISION_MONTH = -5
# Balance buckets of loans and overdrafts and the risk bucket whose rate they take.
RISK_BUCKET_OF = [("B0", "B0"), ("B1A", "B1"), ("B1B", "B1"), ("B2", "B2"), ("B3", "B3"), ("bad_bank", "B6")]


def _netflow_rows(inputs: Inputs, classes) -> DataFrame:
    """Netflow rows with ``a``: the smoothed rate (12-month mean, or the month's value for cards).

    Only the sheets of the given classes are read.
    """
    trailing = Window.partitionBy(*KEY, "member").orderBy("t").rangeBetween(-11, 0)
    lending = [c for c in classes if c != "creditcard"]
    parts = []
    if lending:
        rows = member_values(inputs.member_rates, of_class(inputs.portfolios, *lending), "netflow_rate")
        parts.append(rows.withColumn("a", F.avg("value").over(trailing)))
    if "creditcard" in classes:
        rows = member_values(inputs.member_rates, of_class(inputs.portfolios, "creditcard"), "netflow_rate_provision")
        parts.append(rows.withColumn("a", F.col("value")))
    return reduce(DataFrame.unionByName, parts)


def trailing_netflow_mean(inputs: Inputs) -> DataFrame:
    """12-month trailing mean of each loan and overdraft netflow rate over the months supplied."""
    rows = _netflow_rows(inputs, ["loan", "overdraft"])
    return rows.select(*KEY, "member", "t", F.col("a").alias("mean12"))


def default_probability(inputs: Inputs, classes=("loan", "overdraft", "creditcard")) -> DataFrame:
    """pd of each of the first 13 risk buckets, per month from t = -5."""
    rows = _netflow_rows(inputs, classes).where((F.col("ord") < PD_DEPTH) & (F.col("t") >= FIRST_PROVISION_MONTH))
    down_the_ladder = (
        Window.partitionBy(*KEY, "t").orderBy(F.col("ord").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(*KEY, "t", "member", "ord", F.product("a").over(down_the_ladder).alias("pd"))


def loss_given_default(inputs: Inputs, classes=("loan", "overdraft", "creditcard")) -> DataFrame:
    """Share lost after all recovery stages: product of (1 - recovery rate) per month."""
    rows = member_values(inputs.member_rates, of_class(inputs.portfolios, *classes), "recovery_rate")
    return rows.groupBy(*KEY, "t").agg(F.product(1 - F.col("value")).alias("lgd"))


def provision_rates(inputs: Inputs, classes=("loan", "overdraft", "creditcard")) -> DataFrame:
    """Expected loss rate q = pd x lgd per risk bucket and month (months with recovery rows)."""
    pd_ = default_probability(inputs, classes)
    lgd = loss_given_default(inputs, classes)
    return pd_.join(lgd, [*KEY, "t"]).select(*KEY, "t", "member", (F.col("pd") * F.col("lgd")).alias("q"))


def risk_bucket_provision_rates(inputs: Inputs) -> DataFrame:
    """Provision rate of each loan and overdraft balance bucket (B1A and B1B share B1's rate)
    and of balances sent to the bad bank (B6's rate); NULL when the risk bucket is absent."""
    q = provision_rates(inputs, ("loan", "overdraft"))
    members = sorted({m for _, m in RISK_BUCKET_OF})
    wide = q.groupBy(*KEY, "t").agg(*[F.max(F.when(F.col("member") == m, F.col("q"))).alias(m) for m in members])
    return wide.select(
        *KEY, "t",
        F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(m).alias("q")) for b, m in RISK_BUCKET_OF])),
    )


# Risk bucket whose provision rate each good-bank bucket takes, and the bad-bank rate's bucket.
GOOD_BANK_RISK = {
    "loan": (["B0", "B1", "B1", "B2", "B3"], "B6"),
    "overdraft": (["B0", "B1", "B1", "B2", "B3"], "B6"),
    "creditcard": (["B0", "B1", "B2", "B3"], "B4"),
}


@stage(store=False)
def risk_rate_arrays(inputs: Inputs, product_class: str) -> DataFrame:
    """Provision rates per (portfolio, scenario, t) as ``q_gb`` (one per good-bank bucket, in order)
    and ``q_bb`` (the rate applied to balances leaving the good bank); NULL where absent."""
    gb, bb = GOOD_BANK_RISK[product_class]
    q = provision_rates(inputs, (product_class,))
    members = sorted(set(gb) | {bb})
    wide = q.groupBy(*KEY, "t").agg(*[F.max(F.when(F.col("member") == m, F.col("q"))).alias(m) for m in members])
    return wide.select(*KEY, "t", F.array(*[F.col(m) for m in gb]).alias("q_gb"), F.col(bb).alias("q_bb"))


def provision_charge(balances: DataFrame, q: DataFrame, key) -> DataFrame:
    """Provision stock and charge per key and month t >= 0.

    ``balances`` has one row per key and dense month from t = -2 with
    ``gb`` (good-bank balances, an array) and ``to_bb`` (balance leaving the
    good bank that month).  ``q`` is ``risk_rate_arrays``.  Stock in month t
    is last month's balance times last month's rate; the charge is the
    change in stock (buckets without a rate are skipped) plus last month's
    bad-bank balance times last month's bad-bank rate.  It may be negative.
    """
    key = list(key)
    v = balances.join(q, [*KEY, "t"], "left").select(
        *key, "t",
        F.zip_with("gb", F.coalesce("q_gb", F.array_repeat(F.lit(None).cast("double"), F.size("gb"))),
                   lambda e, r: e * r).alias("v"),
        (F.col("to_bb") * F.col("q_bb")).alias("w"),
    )
    w = Window.partitionBy(*key).orderBy("t")
    v1, v2 = F.lag("v", 1).over(w), F.lag("v", 2).over(w)
    change = F.aggregate(
        F.filter(F.zip_with(v1, v2, lambda a, b: a - b), lambda d: d.isNotNull()),
        F.lit(0.0), lambda s, d: s + d,
    )
    return (
        v.select(*key, "t", v1.alias("stock"), change.alias("_gb"), F.lag("w", 1).over(w).alias("_bb"))
        .where(F.col("t") >= 0)
        .select(*key, "t", "stock", (F.col("_gb") + F.col("_bb")).alias("provision"))
    )
