"""Which submitted workbooks a budget run accepts, and their clean catalog."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import (
    PRODUCT_CLASSES, file_name, is_lock_file, month_start, normalize_key,
)


def rejection_reason(portfolios: DataFrame) -> DataFrame:
    """Add ``reason``: the first reason a workbook is rejected, or NULL when it is accepted."""
    cls = normalize_key("product_class")
    return portfolios.withColumn(
        "reason",
        F.when(file_name("source_file").startswith("~$"), F.lit("lock_file"))
        .when(~cls.isin(*PRODUCT_CLASSES), F.lit("unknown_class"))
        .when(F.col("num_months") < 1, F.lit("bad_horizon")),
    )


_valid_catalogs: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def valid_portfolios(portfolios: DataFrame) -> DataFrame:
    """Accepted workbooks (see ``accepted_workbooks``), built once per workbook frame."""
    valid = _valid_catalogs.get(portfolios)
    if valid is None:
        valid = accepted_workbooks(portfolios)
        _valid_catalogs[portfolios] = valid
    return valid


def accepted_workbooks(portfolios: DataFrame) -> DataFrame:
    """Accepted workbooks with normalised tree keys and calendar columns.

    A workbook is accepted when it is not an editor lock file, its horizon
    is at least one month and its class is one of the six models.
    Adds ``product_class`` (normalised), ``product_key``, ``subproduct_key``
    (``product_key + '_' + normalised subproduct``), ``start_date`` and
    ``payment_rule`` (loans only: ``eqp``, ``emi`` or ``bullet``).
    """
    cls = normalize_key("product_class")
    method = F.lower(F.col("payment_method"))
    return (
        portfolios
        .where(~is_lock_file("source_file") & (F.col("num_months") >= 1) & cls.isin(*PRODUCT_CLASSES))
        .withColumn("product_class", cls)
        .withColumn("product_key", normalize_key("product"))
        .withColumn("subproduct_key", F.concat_ws("_", F.col("product_key"), normalize_key("subproduct")))
        .withColumn("start_date", month_start("start_year", "start_month", F.lit(0)))
        .withColumn(
            "payment_rule",
            F.when(F.col("product_class") != "loan", F.lit(None).cast("string"))
            .when(method == "eqp", F.lit("eqp"))
            .when(method == "emi", F.lit("emi"))
            .otherwise(F.lit("bullet")),
        )
    )


def by_portfolio(rows: DataFrame, facts: DataFrame, how: str = "inner", on: tuple[str, ...] = ("portfolio_id",)) -> DataFrame:
    """Join ``rows`` (with a ``scenario``) to ``facts`` that hold for every scenario of a portfolio.

    Small ``facts`` are broadcast once each by Spark's own threshold.  Where
    both sides are shuffled instead, a portfolio with many scenarios may fill
    most of a partition: Spark splits it for the join, and the computed
    ``portfolio_id`` of the result makes later steps deal the rows by their
    own keys instead of keeping a whole portfolio in one task.
    """
    return rows.join(facts, list(on), how).withColumn("portfolio_id", F.concat("portfolio_id", F.lit("")))


def of_class(portfolios: DataFrame, *classes: str) -> DataFrame:
    """Valid portfolios of the given classes."""
    return valid_portfolios(portfolios).where(F.col("product_class").isin(*classes))


def portfolio_catalog(portfolios: DataFrame) -> DataFrame:
    """One clean row per accepted workbook: tree keys, plan window and payment rule."""
    return valid_portfolios(portfolios).select(
        "portfolio_id", "product_class", "product_key", "subproduct_key", "start_date",
        F.add_months("start_date", F.col("num_months") - 1).alias("end_date"),
        "num_months", "payment_rule",
    )
