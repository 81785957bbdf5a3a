"""Consolidation: run every portfolio through its class model, sum up the product tree, ratios and reports.

All classes' forecasts go into one long table keyed by (portfolio,
scenario, month).  The tree is one ``GROUPING SETS`` aggregate (total,
class, product, subproduct; each level independent), so Spark combines
partial sums map-side and shuffles only (level, node, month) groups,
whose number does not grow with the number of portfolios.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import div
from budgetry.operators import cards, deposits, fee_products, loans, overdrafts
from budgetry.operators.tree import node_lookup, selection_names, sum_tree, with_tree_keys
from budgetry.sources.cells import KEY
from budgetry.sources.portfolios import by_portfolio
from budgetry.sources.tables import Inputs, stage

METRICS = ["eop", "adb", "nii", "nfi", "toi", "provision", "disbursement", "total_issued", "total_activated",
           "total_spend", "monthly_issued"]
RATIOS = ["nii_to_adb", "provision_to_adb", "provision_to_toi", "net_toi_to_adb", "spend_per_card",
          "activation_rate"]
BASE = "base"


def class_forecasts(inputs: Inputs) -> list[DataFrame]:
    """Each class model's monthly forecast (forecast months only), with its own metric columns."""
    return [
        loans.loan_forecast(inputs),
        overdrafts.overdraft_forecast(inputs),
        cards.card_forecast(inputs),
        deposits.deposit_forecast(inputs),
        fee_products.investment_forecast(inputs),
        fee_products.insurance_forecast(inputs),
    ]


def union_forecasts(forecasts: list[DataFrame]) -> DataFrame:
    """All forecasts in one table; metrics a class lacks are NULL; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), forecasts)


@stage(store=False)
def forecast_portfolios(inputs: Inputs) -> DataFrame:
    """Monthly forecast of every valid portfolio and scenario, with its tree keys and every metric."""
    union = union_forecasts(class_forecasts(inputs))
    return with_tree_keys(union, inputs.portfolios).select(
        *KEY, "product_class", "product_key", "subproduct_key", "t", "month",
        *[F.col(m).cast("double").alias(m) for m in METRICS],
    )


def keep_year(forecast: DataFrame, year: int | None) -> DataFrame:
    """One calendar year of forecast months; ``None`` keeps all."""
    return forecast if year is None else forecast.where(F.year("month") == year)


def sum_forecasts(forecast: DataFrame, by: list[str]) -> DataFrame:
    """Add forecasts by calendar month within each group; a metric no member has stays NULL."""
    return forecast.groupBy(*by, "month").agg(*[F.sum(m).alias(m) for m in METRICS])


def rollup_product_tree(forecast: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Sums for the total and every class, product and subproduct node, each level independently.

    Columns: ``level`` (total, class, product, subproduct), ``node``,
    ``month`` and the metrics; ``extra_keys`` (e.g. scenario, year) are kept.
    """
    extra = list(extra_keys or [])
    tree = sum_tree(forecast, [*extra, "month"], METRICS)
    return tree.select(*extra, "level", "node", "month", *METRICS)


def add_ratios(tree: DataFrame) -> DataFrame:
    """Margin, provision, income and card ratios of summed rows (NULL where a divisor is 0 or missing)."""
    return tree.withColumns({
        "nii_to_adb": div(F.col("nii"), F.col("adb")) * 1200,
        "provision_to_adb": div(F.col("provision"), F.col("adb")) * 1200,
        "provision_to_toi": div(F.col("provision"), F.col("toi")) * 100,
        "net_toi_to_adb": div(F.col("toi") - F.col("provision"), F.col("adb")) * 100,
        "spend_per_card": div(F.col("total_spend"), F.col("total_activated")) * 1000,
        "activation_rate": div(F.col("total_activated"), F.col("total_issued")),
    })


def add_monthly_ratios(tree: DataFrame) -> DataFrame:
    """Earlier ratios: unscaled nii/adb and provision/toi, only on rows that have a provision."""
    has = F.col("provision").isNotNull()
    return tree.withColumns({
        "nim_actual": F.when(has, div(F.col("nii"), F.col("adb"))),
        "provision_to_toi_actual": F.when(has, div(F.col("provision"), F.col("toi"))),
    })


def consolidated_budget(inputs: Inputs, year: int | None = None) -> DataFrame:
    """The budget tree of every scenario: each node's monthly sums and ratios for one calendar year.

    Plans are forecast up to that year's end only.
    """
    inputs = inputs if year is None else inputs.until(year)
    return add_ratios(rollup_product_tree(keep_year(forecast_portfolios(inputs), year), ["scenario"]))


def period_summary(tree: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per node: totals and monthly means of the flow metrics, provision over income,
    the mean card spend ratio and closing balances and card counts."""
    keys = [*(by or []), "level", "node"]
    flows = ["toi", "nii", "nfi", "provision", "disbursement", "total_spend", "monthly_issued"]
    closing = ["eop", "total_issued", "total_activated"]
    return tree.groupBy(*keys).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        *[F.sum(m).alias(f"total_{m}") for m in flows],
        *[F.avg(m).alias(f"mean_{m}") for m in flows],
        (div(F.sum("provision"), F.sum("toi")) * 100).alias("provision_to_toi"),
        F.avg("spend_per_card").alias("mean_spend_per_card"),
        *[F.max_by(m, "month").alias(f"closing_{m}") for m in closing],
    )


def closing_tree_values(tree: DataFrame) -> DataFrame:
    """Each scenario's and node's balance and card metrics in the last month, NULL when that month has none."""
    return tree.groupBy("scenario", "level", "node").agg(
        F.max("month").alias("month"),
        *[F.max_by(m, "month").alias(m) for m in ["eop", "adb", "total_issued", "total_activated"]],
    )


def answer_report_requests(inputs: Inputs, requests: DataFrame) -> DataFrame:
    """Period summaries of the nodes each typed selection names, for the request's budget year and every scenario.

    The tree is summed once with the calendar year as an extra key; each
    request then joins the summaries of its own year.
    """
    forecast = forecast_portfolios(inputs).withColumn("year", F.year("month"))
    tree = add_ratios(rollup_product_tree(forecast, ["scenario", "year"]))
    summaries = period_summary(tree, ["scenario", "year"])
    wanted = (
        selection_names(requests).join(node_lookup(inputs.portfolios), "name")
        .select("request_id", "level", "node").distinct()
        .join(requests.select("request_id", F.col("budget_year").alias("year")), "request_id")
    )
    return wanted.join(summaries, ["year", "level", "node"], "left").withColumnRenamed("year", "budget_year")


def scenario_comparison(forecast: DataFrame) -> DataFrame:
    """Per portfolio, month and non-base scenario: scenario minus base for balances, income and provision."""
    cols = ["eop", "adb", "nii", "nfi", "toi", "provision"]
    other = forecast.where(F.col("scenario") != BASE)
    base = (
        forecast.where(F.col("scenario") == BASE)
        .join(other.select("portfolio_id").distinct(), "portfolio_id", "left_semi")  # few portfolios have another scenario
        .select("portfolio_id", "t", *[F.col(c).alias(f"base_{c}") for c in cols])
    )
    return other.transform(by_portfolio, base, on=("portfolio_id", "t")).select(
        "portfolio_id", "scenario", "t", "month",
        *[(F.col(c) - F.col(f"base_{c}")).alias(f"{c}_change") for c in cols],
    )


def stress_toi_percentiles(forecast: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of monthly toi and provision across the stress
    scenarios of each portfolio that has them (one partial aggregate per portfolio and month)."""
    stress = forecast.where(F.col("scenario").startswith("stress"))
    probs = F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))
    g = stress.groupBy("portfolio_id", "t", "month").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.percentile_approx("toi", probs, accuracy).alias("_toi"),
        F.percentile_approx("provision", probs, accuracy).alias("_prov"),
    )
    return g.select(
        "portfolio_id", "t", "month", "scenarios",
        *[F.element_at("_toi", i + 1).alias(f"toi_p{p}") for i, p in enumerate([5, 50, 95])],
        *[F.element_at("_prov", i + 1).alias(f"provision_p{p}") for i, p in enumerate([5, 50, 95])],
    )
