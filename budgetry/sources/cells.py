"""Cleaning of the long assumption tables into model-ready frames.

Repeated keys in the long tables are exact copies of a row, so
de-duplication is a key-level aggregate (``max``).  Blank cells become 0 as
the models read them, except on the investment sheets, where blanks
propagate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import pivot_max, z
from budgetry.sources.portfolios import by_portfolio

KEY = ["portfolio_id", "scenario"]
INVESTMENT_SHEETS = ["to_nii", "to_nfi"]


def dealt_by_key(rows: DataFrame) -> DataFrame:
    """Rows shuffled by portfolio and scenario, for groupings that hardly shrink them.

    Copies are few, so grouping before the shuffle would keep nearly every
    row of a file split in memory and save nothing.  Later groupings and
    windows within a portfolio and scenario need no further shuffle.  The
    number of partitions is given so that Spark does not merge them: their
    rows compress well and take far more memory than their size on disk.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEY)


def join_months(rows: DataFrame, months: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to the stored months of their portfolio and scenario, without a broadcast.

    Stored months compress so well that Spark takes a few of their columns
    for a small table, though they have a row for every month of every
    portfolio and would fill the driver's memory.
    """
    return rows.join(months.hint("merge"), [*KEY, "t"], how)


def is_non_numeric(cells: DataFrame):
    """Disbursement cells holding text that is not a number (value blank, text present)."""
    return (F.col("driver") == "disbursement") & F.col("value").isNull() & F.col("cell_text").isNotNull()


def clean_driver_cells(driver_cells: DataFrame, valid: DataFrame) -> DataFrame:
    """One numeric value per portfolio, scenario, sheet, driver and month of accepted workbooks.

    Non-numeric disbursement cells are left out; blanks become 0 except on
    investment sheets.  Driver names are kept exactly as typed.
    """
    cells = driver_cells.transform(by_portfolio, valid.select("portfolio_id"), "left_semi")
    return (
        cells.where(~is_non_numeric(cells))
        .transform(dealt_by_key)
        .groupBy(*KEY, "sheet", "driver", "t")
        .agg(F.max("value").alias("value"))
        .withColumn("value", F.when(F.col("sheet").isin(*INVESTMENT_SHEETS), F.col("value"))
                    .otherwise(z("value")))
    )


def driver_table(
    driver_cells: DataFrame,
    portfolios: DataFrame,
    sheet: str,
    names: Sequence[str],
    blanks_as_zero: bool = True,
    only_named: bool = True,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """Pivot one sheet's named drivers to columns: one row per key (portfolio and scenario) and month.

    Only ``portfolios`` (already filtered to a class) are read.  A blank
    cell is 0 when ``blanks_as_zero``; a driver with no row that month is
    NULL, so callers decide what missing means.  Exact copies collapse in
    the ``max``.  Names not listed are ignored; with ``only_named=False``
    a month whose only rows have other names still gets a row.
    """
    names = list(names)
    value = z("value") if blanks_as_zero else F.col("value")
    wanted = F.col("sheet") == sheet
    if only_named:
        wanted = wanted & F.col("driver").isin(*names)
    cells = (
        driver_cells.where(wanted)
        .transform(by_portfolio, portfolios.select("portfolio_id"), "left_semi")
    )
    return pivot_max(cells, [*key, "t"], "driver", value, names)


def member_values(
    member_rates: DataFrame,
    portfolios: DataFrame,
    sheets: Sequence[str] | str,
) -> DataFrame:
    """Rows of member x month sheets for the given portfolios, copies once, blanks 0.

    Columns: portfolio_id, scenario, sheet, member, ord, t, value.
    """
    sheets = [sheets] if isinstance(sheets, str) else list(sheets)
    return (
        member_rates.where(F.col("sheet").isin(*sheets))
        .transform(by_portfolio, portfolios.select("portfolio_id"), "left_semi")
        .transform(dealt_by_key)
        .groupBy(*KEY, "sheet", "member", "t")
        .agg(F.min("ord").alias("ord"), F.max(z("value")).alias("value"))
    )


def opening_balance_seeds(opening_balances: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Opening balances per portfolio, book, bucket and history month; blanks 0.

    Loans carry books ``new`` and ``old``; other classes a NULL book.
    Exact copies of a row count once; two different rows for the same
    bucket and month both count (their balances add up).
    """
    return (
        opening_balances.join(portfolios.select("portfolio_id"), "portfolio_id", "left_semi")
        .distinct()
        .groupBy("portfolio_id", "book", "bucket", "t")
        .agg(F.min("ord").alias("ord"), F.sum(z("balance")).alias("balance"))
    )


def dense_months(rows: DataFrame, portfolios: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Every month from a key's first supplied month (or 0, if earlier) to ``num_months - 1``.

    ``rows`` holds the supplied ``(key..., t)`` rows.  Running sums and lags
    over the result are exact even where the sheet skips a month.
    """
    first = rows.groupBy(*key).agg(F.least(F.min("t"), F.lit(0)).alias("first_t"))
    return (
        first.transform(by_portfolio, portfolios.select("portfolio_id", "num_months", "start_year", "start_month"))
        .select(*key, "start_year", "start_month",
                F.explode(F.sequence(F.col("first_t"), F.col("num_months") - 1)).alias("t"))
        .withColumn("month", F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t")))
        .withColumn("days", F.dayofmonth(F.last_day("month")))
        .drop("start_year", "start_month")
    )


def drivers_on_months(
    driver_cells: DataFrame,
    portfolios: DataFrame,
    sheet: str,
    names: Sequence[str],
    key: Sequence[str] = KEY,
) -> DataFrame:
    """A sheet's named drivers on the dense months of each (portfolio, scenario); missing as 0.

    Months run from the first supplied month (history included) to the end
    of the horizon, so windows over ``t`` see every month.
    """
    table = driver_table(driver_cells, portfolios, sheet, names, only_named=False, key=key)
    grid = dense_months(table.select(*key, "t"), portfolios, key)
    return grid.join(table, [*key, "t"], "left").select(
        *key, "t", "month", "days", *[z(n).alias(n) for n in names]
    )


def month_grid(keys: DataFrame, portfolios: DataFrame, first_t: int = 0, key: Sequence[str] = KEY) -> DataFrame:
    """Every month ``first_t .. num_months - 1`` for each distinct key row of ``keys``.

    ``portfolios`` must carry ``num_months``, ``start_year``, ``start_month``.
    Adds ``month`` (first day) and ``days`` (days in the month).
    """
    return (
        keys.select(*key).distinct()
        .transform(by_portfolio, portfolios.select("portfolio_id", "num_months", "start_year", "start_month"))
        .select(*key, "start_year", "start_month",
                F.explode(F.sequence(F.lit(first_t), F.col("num_months") - 1)).alias("t"))
        .withColumn("month", F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t")))
        .withColumn("days", F.dayofmonth(F.last_day("month")))
        .drop("start_year", "start_month")
    )
