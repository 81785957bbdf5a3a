"""Investment and insurance models: income from product sales, no balance sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.sources.cells import KEY, driver_table
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs

INVESTMENT_DRIVERS = ["sales", "rate", "maturity"]
INSURANCE_DRIVERS = ["number_contract", "ape_per_contract", "premium_to_ape", "commission_to_premium",
                     "nfi_to_commission"]


def _in_horizon(df: DataFrame, pf: DataFrame) -> DataFrame:
    return df.transform(by_portfolio, pf.select("portfolio_id", "start_year", "start_month", "num_months")).where(
        (F.col("t") >= 0) & (F.col("t") < F.col("num_months"))
    ).withColumn("month", F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t")))


def _recognised(inputs: Inputs, pf: DataFrame, sheet: str) -> DataFrame:
    """(sales[t-1]/3 + 2·sales[t]/3)·rate·maturity/360 of one sheet; blanks and gaps give NULL."""
    d = driver_table(inputs.driver_cells, pf, sheet, INVESTMENT_DRIVERS, blanks_as_zero=False, only_named=False)
    prev = F.max("sales").over(Window.partitionBy(*KEY).orderBy("t").rangeBetween(-1, -1))
    x = (prev / 3 + 2 * F.col("sales") / 3) * F.col("rate") * F.col("maturity") / 360
    return d.select(*KEY, "t", x.alias(sheet))


def investment_forecast(inputs: Inputs) -> DataFrame:
    """Income of investment sales per month: nii from the 'to_nii' sheet, nfi from 'to_nfi'."""
    pf = of_class(inputs.portfolios, "investment")
    nii = _recognised(inputs, pf, "to_nii")
    nfi = _recognised(inputs, pf, "to_nfi")
    both = nii.join(nfi, [*KEY, "t"], "full")
    return _in_horizon(both, pf).select(
        *KEY, "t", "month", F.col("to_nii").alias("nii"), F.col("to_nfi").alias("nfi"),
        (F.col("to_nii") + F.col("to_nfi")).alias("toi"),
    )


def insurance_forecast(inputs: Inputs) -> DataFrame:
    """Fee income of insurance sales: contracts x premium, commission and fee factors; no interest."""
    pf = of_class(inputs.portfolios, "insurance")
    d = driver_table(inputs.driver_cells, pf, "other_inputs", INSURANCE_DRIVERS, only_named=False)
    nfi = F.lit(1.0)
    for name in INSURANCE_DRIVERS:
        nfi = nfi * F.coalesce(F.col(name), F.lit(0.0))
    return _in_horizon(d, pf).select(*KEY, "t", "month", F.lit(0.0).alias("nii"), nfi.alias("nfi"),
                                     nfi.alias("toi"))
