"""Monthly calendar of each portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import days_in_month, month_label, month_start

HISTORY_MONTHS = 5


def month_spine(valid: DataFrame, history: int = HISTORY_MONTHS) -> DataFrame:
    """One row per portfolio and offset ``-history .. num_months - 1``.

    ``month`` is the first day of the month ``t`` months after the plan's
    start (year rollover and leap years included), ``label`` reads like
    'January 2025' and ``days_in_month`` is the month's length.
    """
    return (
        valid.select("portfolio_id", "start_year", "start_month",
                     F.explode(F.sequence(F.lit(-history), F.col("num_months") - 1)).alias("t"))
        .withColumn("month", month_start("start_year", "start_month", "t"))
        .select(
            "portfolio_id",
            F.col("t").cast("int").alias("t"),
            "month",
            month_label("month").alias("label"),
            days_in_month("month").cast("int").alias("days_in_month"),
        )
    )
