"""Overdraft model: new limits drawn, bucket balances, income and provision.

Overdraft sheets carry migration rates negated, so the model uses minus
the sheet rate.  Balances roll forward month by month with pay-offs,
migration, new sales and drawdowns in one fold per (portfolio, scenario).
New disbursement enters B0 twice, once as a new sale and once as the B0
drawdown (B0's own drawdown rate is not used); that is the model's rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.functions import GOOD_BANK, LOAN_BUCKETS, acc, div, fold_months, let, member_array, z
from budgetry.operators.loans import _inflows, _outflows, new_sale_rates
from budgetry.operators.migration import forecast_rates, portfolio_opening
from budgetry.operators.provision import provision_charge, risk_rate_arrays
from budgetry.sources.cells import KEY, drivers_on_months, member_values
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs, stage

# Drivers of the overdraft 'other_inputs' sheet.
OVERDRAFT_DRIVERS = [
    "disbursement", "newsale_rate_closed_in_month", "newsale_to_bb_rate", "enr_to_bb_historical",
    "ftp_rate", "cii_rate", "other_nii", "account_number", "fee_per_account",
]
TARGETS = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other"]
NB = len(LOAN_BUCKETS)


def overdraft_portfolios(inputs: Inputs) -> DataFrame:
    return of_class(inputs.portfolios, "overdraft")


@stage(store=False)
def overdraft_drivers(inputs: Inputs) -> DataFrame:
    """Drivers on dense months (history included), missing and blank as 0, plus ``adb_factor``:
    2 where blank or missing, as supplied otherwise."""
    pf = overdraft_portfolios(inputs)
    d = drivers_on_months(inputs.driver_cells, pf, "other_inputs", OVERDRAFT_DRIVERS)
    factor = (
        inputs.driver_cells.where((F.col("sheet") == "other_inputs") & (F.col("driver") == "adb_factor"))
        .transform(by_portfolio, pf.select("portfolio_id"), "left_semi")
        .groupBy(*KEY, "t").agg(F.max("value").alias("adb_factor"))
    )
    return (
        d.join(factor, [*KEY, "t"], "left")
        .withColumn("adb_factor", F.coalesce("adb_factor", F.lit(2.0)))
        .transform(by_portfolio, pf.select("portfolio_id", "num_months"))
    )


def _new_sales(d: DataFrame, inputs: Inputs, netted: bool) -> DataFrame:
    d = d.where((F.col("t") >= 0) & (F.col("t") < F.col("num_months"))).join(
        new_sale_rates(inputs, "overdraft"), [*KEY, "t"], "left")
    D = F.col("disbursement")
    amounts = {b: D * z(f"r_{b}") for b in TARGETS[1:]}
    b0 = D - sum(amounts.values()) + D * F.col("newsale_rate_closed_in_month")
    if netted:
        paid_off = (
            member_values(inputs.member_rates, overdraft_portfolios(inputs), "paid_off_rate")
            .where(F.col("member") == "new_sale").select(*KEY, "t", F.col("value").alias("p_new_sale"))
        )
        d = d.join(paid_off, [*KEY, "t"], "left")
        b0 = b0 + D * z("p_new_sale")
    amounts = {"B0": b0, **amounts}
    return d.select(
        *KEY, "t",
        F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), amounts[b].alias("amount")) for b in TARGETS])),
    )


def overdraft_new_sales(inputs: Inputs) -> DataFrame:
    """New overdraft limits drawn, split over the buckets they land in; B0 also takes the
    (negative) share closed within the month."""
    return _new_sales(overdraft_drivers(inputs), inputs, netted=False)


def overdraft_netted_new_sales(inputs: Inputs) -> DataFrame:
    """Earlier rule: as ``overdraft_new_sales``, with B0 also netting the new-sale row's pay-off rate."""
    return _new_sales(overdraft_drivers(inputs), inputs, netted=True)


def _bucket_array(inputs: Inputs, sheet: str, name: str) -> DataFrame:
    rows = member_values(inputs.member_rates, overdraft_portfolios(inputs), sheet)
    return member_array(rows, [*KEY, "t"], "member", "value", LOAN_BUCKETS, name)


def _step(s, x):
    ep = s["E"]
    rates = x["rates"]

    def month(out, inn):
        D = x["D"]
        nr = [D * F.element_at(rates, (NB - 1) * NB + j + 1) for j in range(NB)]
        n0 = D - (nr[1] + nr[2] + nr[3] + nr[4] + nr[5] + nr[6]) + D * x["closed"]
        n = [n0, *nr[1:7]]
        e = []
        for i in range(NB - 1):
            prev = F.element_at(ep, i + 1)
            drawdown = D if i == 0 else F.element_at(x["g"], i + 1) * prev
            e.append(prev * (1 + F.element_at(x["p"], i + 1)) - F.element_at(out, i + 1)
                     + F.element_at(inn, i + 1) + n[i] + drawdown)
        return F.struct(F.array(*e, F.lit(0.0)).alias("E"), inn.alias("inn"))

    return let(_outflows(rates, ep), lambda out: let(_inflows(rates, ep), lambda inn: month(out, inn)))


@stage
def overdraft_fold(inputs: Inputs) -> DataFrame:
    """Bucket balances ``E`` (8 buckets, new_sale always 0) and inflows ``inn`` per key and month t >= 0."""
    d = overdraft_drivers(inputs)
    months = d.where((F.col("t") >= 0) & (F.col("t") < F.col("num_months")))
    rates = forecast_rates(inputs, "overdraft")
    opening = (portfolio_opening(inputs, -1).join(overdraft_portfolios(inputs).select("portfolio_id"), "portfolio_id",
                                                  "left_semi")
               .select("portfolio_id", F.col("opening").alias("open_1")))
    zeros = F.array_repeat(F.lit(0.0), NB)
    x = (
        months.transform(by_portfolio, opening, "left")
        .join(rates, [*KEY, "t"], "left")
        .join(_bucket_array(inputs, "paid_off_rate", "p"), [*KEY, "t"], "left")
        .join(_bucket_array(inputs, "increase_in_month_rate", "g"), [*KEY, "t"], "left")
        .select("*", F.coalesce("rates", F.array_repeat(F.lit(0.0), NB * NB)).alias("_r"))
        .drop("rates").withColumnRenamed("_r", "rates")
        .withColumn("p", F.coalesce("p", zeros)).withColumn("g", F.coalesce("g", zeros))
        .withColumn("D", F.col("disbursement")).withColumn("closed", F.col("newsale_rate_closed_in_month"))
    )
    seed = {
        "E": F.first(F.coalesce("open_1", zeros)).cast("array<double>"),
        "inn": F.first(zeros).cast("array<double>"),
    }
    return fold_months(x, KEY, seed, _step).drop("p", "g")


def overdraft_bucket_balances(inputs: Inputs) -> DataFrame:
    """Month-end balance per overdraft bucket (B0..other) and month."""
    return overdraft_fold(inputs).select(
        *KEY, "t",
        F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), F.element_at("E", i + 1).alias("balance"))
                           for i, b in enumerate(TARGETS)])),
    )


def _gb_sum(c) -> F.Column:
    return sum(F.element_at(c, i + 1) for i in range(len(GOOD_BANK)))


def overdraft_income(inputs: Inputs) -> DataFrame:
    """Month-end and average balance, net interest, fees and operating income per month."""
    return _income(inputs).select(*KEY, "t", "eop", "adb", "nii", "nfi", "toi")


@stage(store=False)
def _income(inputs: Inputs) -> DataFrame:
    f = overdraft_fold(inputs)
    w = Window.partitionBy(*KEY).orderBy("t")
    prev_eop = F.coalesce(F.lag("eop").over(w), _gb_sum(F.coalesce("open_1", F.array_repeat(F.lit(0.0), NB))))
    return (
        f.withColumn("eop", _gb_sum(F.col("E")))
        .withColumn("adb", div(prev_eop + F.col("eop"), F.col("adb_factor")))
        .withColumn("nii", acc("adb", F.col("ftp_rate") + F.col("cii_rate"), F.col("days")) + F.col("other_nii"))
        .withColumn("nfi", F.col("account_number") * F.col("fee_per_account"))
        .withColumn("toi", F.col("nii") + F.col("nfi"))
        .withColumn("to_bb", F.element_at("inn", 6) - F.col("newsale_to_bb_rate") * F.col("D"))
    )


@stage(store=False)
def overdraft_provision(inputs: Inputs) -> DataFrame:
    """Provision stock (good-bank array) and charge per month."""
    income = _income(inputs)
    gb = F.array(*[F.element_at("E", i + 1) for i in range(len(GOOD_BANK))])
    months = income.select(*KEY, "t", gb.alias("gb"), "to_bb")
    keys = income.where(F.col("t") == 0).select(*KEY, "open_1")
    open_2 = portfolio_opening(inputs, -2).select("portfolio_id", F.col("opening").alias("open_2"))
    hist_bb = overdraft_drivers(inputs).where(F.col("t") == -1).select(*KEY, F.col("enr_to_bb_historical").alias("hb"))
    zeros = F.array_repeat(F.lit(0.0), NB)
    seeds = (
        keys.transform(by_portfolio, open_2, "left").join(hist_bb, KEY, "left")
        .select(*KEY, F.inline(F.array(
            F.struct(F.lit(-2).alias("t"), F.coalesce("open_2", zeros).alias("v"), F.lit(0.0).alias("to_bb")),
            F.struct(F.lit(-1).alias("t"), F.coalesce("open_1", zeros).alias("v"), z("hb").alias("to_bb")),
        )))
        .select(*KEY, "t", F.array(*[F.element_at("v", i + 1) for i in range(len(GOOD_BANK))]).alias("gb"), "to_bb")
    )
    return provision_charge(months.unionByName(seeds), risk_rate_arrays(inputs, "overdraft"), KEY)


@stage(store=False)
def overdraft_forecast(inputs: Inputs) -> DataFrame:
    """Monthly overdraft forecast: eop, adb, nii, nfi, toi and provision."""
    return _income(inputs).join(overdraft_provision(inputs), [*KEY, "t"], "left").select(
        *KEY, "t", "month", "eop", "adb", "nii", "nfi", "toi", "provision")


def overdraft_bad_bank_transfer(inputs: Inputs) -> DataFrame:
    """Balance leaving the good bank per month, with the sheet's history at t = -1."""
    hist = overdraft_drivers(inputs).where(F.col("t") == -1).select(
        *KEY, "t", F.col("enr_to_bb_historical").alias("to_bb"))
    return _income(inputs).select(*KEY, "t", "to_bb").unionByName(hist)
