"""Delinquency migration matrices of loans and overdrafts.

Rates arrive as long ``(from_bucket, to_bucket, t, rate)`` rows.  Loan
sheets carry positive rates; overdraft sheets carry them negated, so the
model uses minus the sheet rate for overdrafts.  An absent pair is a 0
rate.  Matrices are assembled per (portfolio, scenario, month) with one
aggregate (combined map-side), never by joining a generated pair grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import CARD_GOOD_BANK, GOOD_BANK, LOAN_BUCKETS, pivot_max, z
from budgetry.sources.cells import KEY, opening_balance_seeds
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs

PAIRS = [(a, b) for a in LOAN_BUCKETS for b in LOAN_BUCKETS]
OTHER_NAME = "unknown bucket"


def _pair_name(a: str, b: str) -> str:
    return f"r__{a}__{b}"


def migration_portfolios(inputs: Inputs) -> DataFrame:
    """Valid loan and overdraft portfolios with a ``sign`` for their sheet rates."""
    return of_class(inputs.portfolios, "loan", "overdraft").withColumn(
        "sign", F.when(F.col("product_class") == "overdraft", F.lit(-1.0)).otherwise(F.lit(1.0))
    )


def forecast_rates(inputs: Inputs, *classes: str) -> DataFrame:
    """``rate_matrix`` of some classes, for the months that their portfolios forecast."""
    pf = migration_portfolios(inputs).where(F.col("product_class").isin(*classes))
    return _matrices(inputs.flow_rates.where(F.col("t") >= 0).transform(
        by_portfolio, pf.select("portfolio_id", "sign", "num_months")).where(F.col("t") < F.col("num_months")))


def rate_matrix(inputs: Inputs, months=None) -> DataFrame:
    """One row per (portfolio_id, scenario, t) present in flow_rates with ``rates``: the 64
    model-signed rates in from-major bucket order (absent or blank as 0).

    ``months`` optionally restricts ``t`` (a Column predicate), pushed to the scan.
    """
    rows = inputs.flow_rates if months is None else inputs.flow_rates.where(months)
    return _matrices(rows.transform(by_portfolio, migration_portfolios(inputs).select("portfolio_id", "sign")))


def _matrices(rows: DataFrame) -> DataFrame:
    terms = ", ".join(
        f"coalesce(max(CASE WHEN from_bucket = '{a}' AND to_bucket = '{b}' THEN rate END), 0D)" for a, b in PAIRS)
    wide = rows.groupBy(*KEY, "t").agg(F.expr(f"array({terms})").alias("sheet_rates"), F.first("sign").alias("sign"))
    return wide.selectExpr(*KEY, "t", "transform(sheet_rates, r -> r * sign) AS rates")


def transition_rates(inputs: Inputs) -> DataFrame:
    """The complete 8 x 8 matrix of every loan and overdraft month, one row per ordered pair."""
    pairs = F.array(*[F.struct(F.lit(a).alias("from_bucket"), F.lit(b).alias("to_bucket"),
                               F.lit(i).alias("i")) for i, (a, b) in enumerate(PAIRS)])
    return (
        rate_matrix(inputs)
        .select(*KEY, "t", "rates", F.inline(pairs))
        .select(*KEY, "t", "from_bucket", "to_bucket", F.element_at("rates", F.col("i") + 1).alias("rate"))
    )


def opening_vectors(inputs: Inputs, t: int = -1) -> DataFrame:
    """Opening balance vector of the 8 loan buckets per (portfolio_id, book) at month ``t``;
    missing buckets are 0.  Only books present in opening_balances (a NULL book is its own group)."""
    seeds = opening_balance_seeds(inputs.opening_balances, migration_portfolios(inputs))
    at_t = seeds.groupBy("portfolio_id", "book").agg(
        *[F.sum(F.when((F.col("bucket") == b) & (F.col("t") == t), F.col("balance"))).alias(b)
          for b in LOAN_BUCKETS]
    )
    return at_t.select(
        "portfolio_id", "book", F.array(*[z(F.col(f"`{b}`")) for b in LOAN_BUCKETS]).alias("opening")
    )


def portfolio_opening(inputs: Inputs, t: int = -1) -> DataFrame:
    """Opening balance vector of the 8 buckets per portfolio at month ``t``, over all its rows
    whatever their book (for classes that have no books); missing buckets are 0."""
    seeds = opening_balance_seeds(inputs.opening_balances, migration_portfolios(inputs))
    at_t = seeds.groupBy("portfolio_id").agg(
        *[F.sum(F.when((F.col("bucket") == b) & (F.col("t") == t), F.col("balance"))).alias(b)
          for b in LOAN_BUCKETS]
    )
    return at_t.select("portfolio_id", F.array(*[z(F.col(f"`{b}`")) for b in LOAN_BUCKETS]).alias("opening"))


def first_month_flows(inputs: Inputs) -> DataFrame:
    """Balance moved between every pair of buckets in month 0: rate(t=0) x opening balance(t=-1).

    Opening balances serve every scenario of a portfolio.
    """
    matrix = rate_matrix(inputs, F.col("t") == 0)
    opening = opening_vectors(inputs)
    pairs = F.array(*[F.struct(F.lit(a).alias("from_bucket"), F.lit(b).alias("to_bucket"),
                               F.lit(i).alias("i"), F.lit(i // len(LOAN_BUCKETS)).alias("f"))
                      for i, (a, b) in enumerate(PAIRS)])
    return (
        matrix.transform(by_portfolio, opening)
        .select(*KEY, "book", "rates", "opening", F.inline(pairs))
        .select(*KEY, "book", "from_bucket", "to_bucket",
                (F.element_at("rates", F.col("i") + 1) * F.element_at("opening", F.col("f") + 1)).alias("flow"))
    )


def bucket_flow_totals(inputs: Inputs) -> DataFrame:
    """First-month outflow, inflow and net flow per bucket (diagonal flows count in both)."""
    flows = first_month_flows(inputs)
    legs = flows.select(
        *KEY, "book",
        F.inline(F.array(
            F.struct(F.col("from_bucket").alias("bucket"), F.col("flow").alias("out_amt"), F.lit(0.0).alias("in_amt")),
            F.struct(F.col("to_bucket").alias("bucket"), F.lit(0.0).alias("out_amt"), F.col("flow").alias("in_amt")),
        )),
    )
    return (
        legs.groupBy(*KEY, "book", "bucket")
        .agg(F.sum("out_amt").alias("outflow"), F.sum("in_amt").alias("inflow"))
        .withColumn("net", F.col("inflow") - F.col("outflow"))
    )


def migration_rate_checks(inputs: Inputs) -> DataFrame:
    """Per month and source bucket: pairs supplied, total outflow to other buckets, diagonal rate,
    and a flag ('ok' or 'check') for matrices to review before the forecast runs."""
    pf = migration_portfolios(inputs).select("portfolio_id", "sign")
    source, other = F.col("from_bucket"), F.col("unknown.to_bucket")
    known = F.coalesce(F.col("to_bucket").isin(*LOAN_BUCKETS), F.lit(False))
    # One row per source bucket holds the rates to all known buckets; any other name has a row of its own.
    rates = pivot_max(
        inputs.flow_rates.transform(by_portfolio, pf).withColumn("unknown", F.when(~known, F.struct("to_bucket")))
        .withColumn("target", F.when(known, F.col("to_bucket")).otherwise(F.lit(OTHER_NAME))),
        [*KEY, "t", "from_bucket", "unknown"], "target", z("rate") * F.col("sign"), [*LOAN_BUCKETS, OTHER_NAME])
    targets = [(F.lit(b), F.col(f"`{b}`")) for b in LOAN_BUCKETS] + [(other, F.col(OTHER_NAME))]
    checks = rates.select(
        *KEY, "t", "from_bucket",
        sum(r.isNotNull().cast("int") for _, r in targets).alias("pairs"),
        sum(F.when(b != source, z(r)).otherwise(F.lit(0.0)) for b, r in targets).alias("outflow"),
        F.coalesce(*[F.when(b == source, r) for b, r in targets]).alias("diagonal"),
    ).groupBy(*KEY, "t", "from_bucket").agg(
        F.sum("pairs").cast("int").alias("pairs"), F.sum("outflow").alias("outflow"),
        F.coalesce(F.max("diagonal"), F.lit(0.0)).alias("diagonal"))
    ok = (F.col("pairs") == 8) & (F.col("diagonal") == 0) & (F.col("outflow") >= 0) & (F.col("outflow") < 1)
    return checks.withColumn("flag", F.when(ok, F.lit("ok")).otherwise(F.lit("check")))


def good_bank_opening_balance(inputs: Inputs) -> DataFrame:
    """Opening good-bank balance (B0..B3) per portfolio, book and history month."""
    pf = of_class(inputs.portfolios, "loan", "overdraft", "creditcard").select("portfolio_id", "product_class")
    seeds = opening_balance_seeds(inputs.opening_balances, pf).join(pf, "portfolio_id")
    in_gb = F.when(F.col("product_class") == "creditcard", F.col("bucket").isin(*CARD_GOOD_BANK)) \
        .otherwise(F.col("bucket").isin(*GOOD_BANK))
    return seeds.groupBy("portfolio_id", "book", "t").agg(
        F.coalesce(F.sum(F.when(in_gb, F.col("balance"))), F.lit(0.0)).alias("eop"))
