"""Input checks run before the forecast: rejected records and sheet coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.sources.cells import KEY, is_non_numeric
from budgetry.sources.portfolios import by_portfolio, rejection_reason, valid_portfolios
from budgetry.sources.tables import Inputs

# Tables with a row per cell and month: sending them the accepted portfolios costs less than shuffling them.
CELL_TABLES = ["driver_cells", "flow_rates", "member_rates"]
REJECTION_COLUMNS = ["source_table", "portfolio_id", "scenario", "sheet", "driver", "t", "reason"]


def rejected_records(inputs: Inputs) -> DataFrame:
    """Every workbook or assumption cell a budget run rejects, with the first reason that applies.

    Workbooks: ``lock_file``, ``unknown_class``, ``bad_horizon``.  Cells
    (of accepted workbooks only): ``non_numeric`` disbursement text, one
    row per portfolio, scenario, sheet and month.  Blank cells are not
    errors: the models read them as 0.
    """
    null_str = F.lit(None).cast("string")
    workbooks = (
        rejection_reason(inputs.portfolios).where(F.col("reason").isNotNull())
        .select(F.lit("portfolios").alias("source_table"), "portfolio_id",
                null_str.alias("scenario"), null_str.alias("sheet"), null_str.alias("driver"),
                F.lit(None).cast("int").alias("t"), "reason")
    )
    valid_ids = valid_portfolios(inputs.portfolios).select("portfolio_id").hint("merge")  # few cells are rejected
    cells = (
        inputs.driver_cells.where(is_non_numeric(inputs.driver_cells))
        .transform(by_portfolio, valid_ids, "left_semi")
        .select(F.lit("driver_cells").alias("source_table"), "portfolio_id", "scenario", "sheet",
                "driver", "t", F.lit("non_numeric").alias("reason"))
        .distinct()
    )
    return workbooks.unionByName(cells)


def accepted_inputs(inputs: Inputs) -> Inputs:
    """The rows of accepted workbooks, without the cells that ``rejected_records`` names.

    The accepted portfolios pass through the driver once for each table they
    are broadcast to, so only the tables of cells get them that way.
    """
    ids = valid_portfolios(inputs.portfolios).select("portfolio_id")
    accepted, cells = inputs.only(ids.hint("merge")), inputs.only(ids)
    for name in CELL_TABLES:
        setattr(accepted, name, getattr(cells, name))
    accepted.driver_cells = accepted.driver_cells.where(~F.coalesce(is_non_numeric(accepted.driver_cells), F.lit(False)))
    return accepted


def store_validated(inputs: Inputs, path: str) -> None:
    """Write the rejected records to ``<path>/quarantine`` and each table's accepted rows to ``<path>/<table>``."""
    rejected_records(inputs).write.parquet(f"{path}/quarantine")
    accepted = accepted_inputs(inputs)
    for name in Inputs.__dataclass_fields__:
        getattr(accepted, name).write.parquet(f"{path}/{name}")


def driver_month_coverage(inputs: Inputs) -> DataFrame:
    """Per portfolio, scenario and assumption sheet: first and last month supplied, number of
    months supplied, and forecast months (0 .. num_months - 1) with no row on the sheet."""
    valid = valid_portfolios(inputs.portfolios).select("portfolio_id", "num_months")
    months = (
        inputs.driver_cells.select(*KEY, "sheet", "t")
        .transform(by_portfolio, valid)
        .groupBy(*KEY, "sheet", "t").agg(F.first("num_months").alias("num_months"))
    )
    in_forecast = (F.col("t") >= 0) & (F.col("t") < F.col("num_months"))
    return months.groupBy(*KEY, "sheet").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).cast("int").alias("months"),
        (F.first("num_months") - F.count(F.when(in_forecast, F.lit(1)))).cast("int").alias("missing_forecast"),
    )
