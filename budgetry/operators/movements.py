"""Where lending balances go: their monthly changes, pooled migration rates and the fate of each month's new lending.

All three read the balance folds of loans and overdrafts and sum them up
the product tree, so results hold for any node, not only for portfolios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetry.functions import GOOD_BANK, LOAN_BUCKETS, at, div, fold_months, z
from budgetry.operators.loans import loan_bucket_fold
from budgetry.operators.migration import forecast_rates
from budgetry.operators.overdrafts import overdraft_fold
from budgetry.operators.tree import sum_tree, with_tree_keys
from budgetry.sources.cells import KEY, month_grid
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs

NB, NG = len(LOAN_BUCKETS), len(GOOD_BANK)
NEW_SALE = LOAN_BUCKETS.index("new_sale")
BAD_BANK = LOAN_BUCKETS.index("B4+")
# Driver sheet with the new lending of each class.
LENDING_SHEETS = {"loan": "other_inputs_new", "overdraft": "other_inputs"}


def _rate(rates: Column, i: int, j: int) -> Column:
    return at(rates, i * NB + j)


def loan_balance_walk(inputs: Inputs) -> DataFrame:
    """Each month's change of the good-bank loan balance, split into its causes, for every tree node.

    closing = opening + new_sales - scheduled_paid - prepaid - overdue_paid
    - moved_out + moved_in.  Flows within the good bank cancel.  A book
    leaves the walk when its balance is no longer known (NULL).
    """
    opening, closing, paid, rates = (F.col(c) for c in ("Eprev", "E", "p", "rates"))
    good, bad = range(NG), range(NG, NB)
    total = lambda values, buckets: sum(at(values, b) for b in buckets)
    moved = lambda sources, targets: sum(at(opening, i) * _rate(rates, i, j) for i in sources for j in targets)
    parts = {
        "opening": total(opening, good), "new_sales": F.col("D") + F.col("nbb"), "scheduled_paid": F.col("due"),
        "prepaid": F.col("prepay"), "overdue_paid": -total(paid, good[1:]), "moved_out": moved(good, bad),
        "moved_in": moved(bad, good), "closing": total(closing, good),
    }
    books = loan_bucket_fold(inputs).where(at(closing, 0).isNotNull()).select(
        *KEY, "month", *[amount.alias(name) for name, amount in parts.items()])
    return sum_tree(with_tree_keys(books, inputs.portfolios), ["scenario", "month"], list(parts)).select(
        "scenario", "level", "node", "month", *parts)


def pooled_migration_matrix(inputs: Inputs) -> DataFrame:
    """Migration rates out of the good-bank buckets for every tree node and month, weighted by balances.

    A rate is the flow of all the node's loans and overdrafts over last
    month's balance in the source bucket; NULL where that balance is 0.
    """
    before = F.lag("E").over(Window.partitionBy(*KEY).orderBy("t"))
    overdrafts = overdraft_fold(inputs).withColumn(
        "Eprev", F.coalesce(before, "open_1", F.array_repeat(F.lit(0.0), NB)))
    columns = [*KEY, "month", "Eprev", "rates"]
    balances = loan_bucket_fold(inputs).select(*columns).unionByName(overdrafts.select(*columns))
    flows = [f"to_{j}" for j in range(NB)]
    sources = F.array(*[
        F.struct(F.lit(b).alias("from_bucket"), at(F.col("Eprev"), i).alias("balance"),
                 *[(at(F.col("Eprev"), i) * _rate(F.col("rates"), i, j)).alias(flows[j]) for j in range(NB)])
        for i, b in enumerate(GOOD_BANK)])
    rows = balances.select(*KEY, "month", F.inline(sources)).where(F.col("balance").isNotNull())
    tree = sum_tree(with_tree_keys(rows, inputs.portfolios), ["scenario", "month", "from_bucket"], ["balance", *flows])
    targets = F.array(*[F.struct(F.lit(b).alias("to_bucket"), F.col(flow).alias("flow"))
                        for b, flow in zip(LOAN_BUCKETS, flows, strict=True)])
    return tree.select("scenario", "level", "node", "month", "from_bucket", "balance", F.inline(targets)).select(
        "scenario", "level", "node", "month", "from_bucket", "to_bucket", "balance", "flow",
        div("flow", "balance").alias("rate"))


def _migrated(amounts: Column, rates: Column) -> Column:
    """Bucket amounts one month on: the good bank passes on its share, amounts outside it stay.

    The last element is the amount lent and never changes.
    """
    def bucket(j: int) -> Column:
        arrives = sum(at(amounts, i) * _rate(rates, i, j) for i in range(NG) if i != j)
        leaves = at(amounts, j) * sum(_rate(rates, j, k) for k in range(NB) if k != j) if j < NG else F.lit(0.0)
        return at(amounts, j) + arrives - leaves

    return F.array(*map(bucket, range(NB)), at(amounts, NB))


def vintage_default_curves(inputs: Inputs) -> DataFrame:
    """How much of each month's new lending is overdue or defaulted by age, for every tree node.

    One fold per portfolio and scenario carries all its vintages through
    the months.  Repayments are left out, so the shares show migration alone.
    """
    portfolios = of_class(inputs.portfolios, *LENDING_SHEETS)
    ids = portfolios.select("portfolio_id", "product_class")
    cells = inputs.driver_cells.transform(by_portfolio, ids)
    sheet = F.when(F.col("product_class") == "loan", LENDING_SHEETS["loan"]).otherwise(LENDING_SHEETS["overdraft"])
    lent = cells.where((F.col("driver") == "disbursement") & (F.col("sheet") == sheet)).groupBy(*KEY, "t").agg(
        F.max(z("value")).alias("D"))
    rates = forecast_rates(inputs, *LENDING_SHEETS)
    months = (
        month_grid(cells, portfolios).join(lent, [*KEY, "t"], "left").join(rates, [*KEY, "t"], "left")
        .select(*KEY, "t", "month", z("D").alias("D"),
                F.coalesce("rates", F.array_repeat(F.lit(0.0), NB * NB)).alias("rates"))
    )

    def step(state: Column, month: Column) -> Column:
        amount, rates = month["D"], month["rates"]
        landed = [amount * _rate(rates, NEW_SALE, j) for j in range(1, NEW_SALE)]
        fresh = F.array(amount - sum(landed), *landed, F.lit(0.0), amount)
        return F.struct(F.concat(F.transform(state["vintages"], lambda v: _migrated(v, rates)), F.array(fresh)).alias("vintages"))

    none = F.first(F.array().cast("array<array<double>>"))
    aged = fold_months(months, KEY, {"vintages": none}, step).select(
        *KEY, "t", "month", F.posexplode("vintages").alias("lent_at", "amounts"))
    amounts = F.col("amounts")
    rows = aged.select(
        *KEY, F.add_months("month", F.col("lent_at") - F.col("t")).alias("vintage"), (F.col("t") - F.col("lent_at")).alias("age"),
        at(amounts, NB).alias("lent"), sum(at(amounts, b) for b in range(1, NG)).alias("overdue"),
        at(amounts, BAD_BANK).alias("defaulted"))
    sums = ["lent", "overdue", "defaulted"]
    return sum_tree(with_tree_keys(rows, inputs.portfolios), ["scenario", "vintage", "age"], sums).select(
        "scenario", "level", "node", "vintage", "age", *sums, div("defaulted", "lent").alias("default_share"))
