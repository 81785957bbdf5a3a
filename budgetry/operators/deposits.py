"""Deposit model: balances by deposit type, net interest, fees and income.

Deposit month-end balances are an input series, so nothing here is
recursive: balances by type are a join with the composition sheet, the
average balance is a one-month range window, and the compounding
remittance fee is a running product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.functions import acc, z
from budgetry.sources.cells import KEY, driver_table, member_values
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs, stage

# Named drivers of the deposit 'other_inputs' sheet.
DEPOSIT_DRIVERS = [
    "eop", "bond_par_value", "bond_nii_rate", "bond_maturity", "debit_cards_num", "fee_per_card",
    "other_fees_per_active", "active_customers", "remittance_historical", "remittance_growth_rate",
    "fe_credit",
]
TYPE_SHEETS = ["composition", "cii_rate", "ftp_rate"]


def _by_key():
    return Window.partitionBy(*KEY).orderBy("t")


def deposit_portfolios(inputs: Inputs) -> DataFrame:
    return of_class(inputs.portfolios, "deposit")


@stage(store=False)
def deposit_driver_table(inputs: Inputs) -> DataFrame:
    """One row per portfolio, scenario and month with any deposit driver row; one column per driver.

    Blank cells are 0; a driver without a row that month is NULL.
    """
    return driver_table(inputs.driver_cells, deposit_portfolios(inputs), "other_inputs", DEPOSIT_DRIVERS,
                        only_named=False)


def _with_previous_eop(drivers: DataFrame) -> DataFrame:
    """Adds ``previous_eop``: the eop of month t-1, NULL when that month has no eop row."""
    return drivers.withColumn("previous_eop", F.max("eop").over(_by_key().rangeBetween(-1, -1)))


@stage(store=False)
def _type_values(inputs: Inputs) -> DataFrame:
    """Composition, customer and funding rate per deposit type and month (missing 0),
    for the types present in the composition sheet, with last month's composition."""
    rows = member_values(inputs.member_rates, deposit_portfolios(inputs), TYPE_SHEETS)
    wide = rows.groupBy(*KEY, "member", "t").agg(
        *[F.max(F.when(F.col("sheet") == s, F.col("value"))).alias(s) for s in TYPE_SHEETS]
    ).where(F.col("composition").isNotNull())
    by_type = Window.partitionBy(*KEY, "member").orderBy("t").rangeBetween(-1, -1)
    return (
        wide.withColumn("previous_composition", z(F.max("composition").over(by_type)))
        .withColumn("cii_rate", z("cii_rate"))
        .withColumn("ftp_rate", z("ftp_rate"))
        .withColumnRenamed("member", "deposit_type")
    )


def deposit_balance_by_type(inputs: Inputs) -> DataFrame:
    """Month-end balance of each deposit type: eop times the type's (unnormalised) share."""
    drivers = deposit_driver_table(inputs).select(*KEY, "t", "eop")
    shares = member_values(inputs.member_rates, deposit_portfolios(inputs), "composition")
    return (
        shares.join(drivers, [*KEY, "t"], "left")
        .select(*KEY, "t", F.col("member").alias("deposit_type"),
                (z("eop") * F.col("value")).alias("eop_type"))
    )


def deposit_balances(inputs: Inputs) -> DataFrame:
    """Month-end and average balances by deposit type and in total, for forecast months with an eop row."""
    drivers = _with_previous_eop(deposit_driver_table(inputs)).where((F.col("t") >= 0) & F.col("eop").isNotNull())
    types = _type_values(inputs)
    return drivers.join(types, [*KEY, "t"]).select(
        *KEY, "t", "deposit_type",
        (F.col("eop") * F.col("composition")).alias("eop_type"),
        ((F.col("previous_eop") * F.col("previous_composition") + F.col("eop") * F.col("composition")) / 2)
        .alias("adb_type"),
        ((F.col("previous_eop") + F.col("eop")) / 2).alias("adb"),
    )


def _days(inputs: Inputs) -> DataFrame:
    return deposit_portfolios(inputs).select("portfolio_id", "start_year", "start_month", "num_months")


def _type_interest(inputs: Inputs, drivers: DataFrame) -> DataFrame:
    """Sum over deposit types of funding credit minus customer interest, per key and month."""
    types = _type_values(inputs)
    month_days = F.dayofmonth(F.last_day(F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t"))))
    joined = (
        drivers.select(*KEY, "t", "eop", "previous_eop")
        .join(types, [*KEY, "t"])
        .transform(by_portfolio, _days(inputs))
        .withColumn("adb_type", (F.col("previous_eop") * F.col("previous_composition")
                                 + F.col("eop") * F.col("composition")) / 2)
        .withColumn("term", acc("adb_type", "ftp_rate", month_days) - F.col("adb_type") * F.col("cii_rate") / 12)
    )
    return joined.groupBy(*KEY, "t").agg(
        F.when(F.count("term") == F.count(F.lit(1)), F.sum("term")).alias("type_nii"),
    )


def deposit_net_interest(inputs: Inputs) -> DataFrame:
    """Net interest income per forecast month with an eop row: per-type funding credit
    (actual/360) minus customer interest (monthly), plus bond income."""
    return _deposit_income(inputs).select(*KEY, "t", "nii")


def _remittance(drivers: DataFrame) -> DataFrame:
    """Adds ``remit``: remittance history compounded by growth over all supplied months so far."""
    running = _by_key().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return drivers.withColumn(
        "remit", z("remittance_historical") * F.product(1 + z("remittance_growth_rate")).over(running)
    )


def _fees(drivers: DataFrame) -> DataFrame:
    d = _remittance(drivers)
    return d.withColumn(
        "nfi",
        z("debit_cards_num") * z("fee_per_card") + z("other_fees_per_active") * z("active_customers")
        + F.col("remit") + z("fe_credit"),
    )


def deposit_fees(inputs: Inputs) -> DataFrame:
    """Net fee income per forecast month with any driver row: card fees, per-customer fees,
    compounding remittance fees and other credits."""
    return _fees(deposit_driver_table(inputs)).where(F.col("t") >= 0).select(*KEY, "t", "nfi")


@stage(store=False)
def _deposit_income(inputs: Inputs) -> DataFrame:
    """Drivers with previous eop, adb, nii and nfi, for months t >= 0 with an eop row.

    A month whose previous month has no eop row has no average balance, so
    its adb and nii are NULL.
    """
    drivers = _fees(_with_previous_eop(deposit_driver_table(inputs)))
    drivers = drivers.where((F.col("t") >= 0) & F.col("eop").isNotNull())
    types = _type_interest(inputs, drivers)
    bond = z("bond_par_value") * z("bond_nii_rate") * z("bond_maturity") / 360
    return (
        drivers.join(types, [*KEY, "t"], "left")
        .withColumn("nii", F.when(F.col("previous_eop").isNotNull(), F.coalesce("type_nii", F.lit(0.0)) + bond))
        .withColumn("adb", (F.col("previous_eop") + F.col("eop")) / 2)
    )


def deposit_forecast(inputs: Inputs) -> DataFrame:
    """Monthly deposit forecast for 0 <= t < num_months: eop, adb, nii, nfi and toi."""
    income = _deposit_income(inputs).transform(by_portfolio, _days(inputs)).where(F.col("t") < F.col("num_months"))
    return income.select(
        *KEY, "t",
        F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t")).alias("month"),
        "eop", "adb", "nii", "nfi", (F.col("nii") + F.col("nfi")).alias("toi"),
    )


def deposit_eop_change(inputs: Inputs) -> DataFrame:
    """Month-over-month change of deposit eop, history included; NULL when t-1 has no eop row."""
    drivers = _with_previous_eop(deposit_driver_table(inputs)).where(F.col("eop").isNotNull())
    return drivers.select(*KEY, "t", "eop", "previous_eop", (F.col("eop") - F.col("previous_eop")).alias("change"))


def closing_deposit_balance(inputs: Inputs) -> DataFrame:
    """Closing eop of each calendar year of the forecast, per portfolio and scenario."""
    drivers = deposit_driver_table(inputs).where(F.col("eop").isNotNull() & (F.col("t") >= 0))
    months = (
        drivers.transform(by_portfolio, _days(inputs)).where(F.col("t") < F.col("num_months"))
        .withColumn("month", F.add_months(F.make_date("start_year", "start_month", F.lit(1)), F.col("t")))
    )
    return months.groupBy(*KEY, F.year("month").alias("year")).agg(
        F.max("month").alias("closing_month"),
        F.max_by("eop", "month").alias("closing_eop"),
    )
