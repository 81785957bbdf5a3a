"""Credit card model: card stock, spend, instalment plans, the delinquency ladder, income.

Cards in force roll forward with attrition and new issuance (a scalar
fold).  Spend splits into retail, online and cash; a share of it becomes
instalment plans per tenor, repaid evenly over each tenor's window (a
running sum and an equi-join on ``t - n``, no per-row Python).  The
current-bucket balance and the 16-bucket delinquency ladder roll forward
in one fold per (portfolio, scenario).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetry.functions import CARD_BUCKETS, acc, div, fold_months, member_array, z
from budgetry.operators.provision import provision_charge, risk_rate_arrays
from budgetry.sources.cells import KEY, drivers_on_months, join_months, member_values, opening_balance_seeds
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs, stage

# Drivers of the card 'other_inputs' sheet.
CARD_DRIVERS = [
    "total_issued_historical", "attrition_rate", "monthly_issued", "activation_rate",
    "retail_spend_per_activated", "onl_spend_per_activated", "cash_spend_per_activated",
    "total_spend_historical", "emi_to_spending_pc", "revolving_rate", "billing_day", "cii_rate", "emi_rate",
    "ftp_rate", "interchange_rate", "annual_fee_rate", "annual_renew_pc", "annual_fee_waiver_for_new",
    "late_payment_charge_rate", "fx_fee_rate", "oversea_spending_pc", "cash_advance_rate",
    "installment_to_gross", "interchange_to_gross", "misc_to_gross", "mcbs_to_interchange",
    "mc_guarantee_rate", "sms_banking_rate", "customer_reward_rate",
]
NC = len(CARD_BUCKETS)
CARD_METRICS = ["eop", "adb", "nii", "nfi", "toi", "provision", "total_issued", "total_activated",
                "total_spend", "monthly_issued"]


def card_portfolios(inputs: Inputs) -> DataFrame:
    return of_class(inputs.portfolios, "creditcard")


@stage(store=False)
def card_drivers(inputs: Inputs) -> DataFrame:
    pf = card_portfolios(inputs)
    return drivers_on_months(inputs.driver_cells, pf, "other_inputs", CARD_DRIVERS).transform(
        by_portfolio, pf.select("portfolio_id", "num_months"))


def _forecast_months(d: DataFrame) -> DataFrame:
    return d.where((F.col("t") >= 0) & (F.col("t") < F.col("num_months")))


@stage
def card_stock_table(inputs: Inputs) -> DataFrame:
    """Drivers of forecast months with total_issued, total_activated and the spend channels."""
    d = card_drivers(inputs)
    seed = d.where(F.col("t") == -1).select(*KEY, F.col("total_issued_historical").alias("issued_0"))
    months = _forecast_months(d).join(seed, KEY, "left")

    def step(s, x):
        return F.struct((s["issued"] * (1 - x["attrition_rate"]) + x["monthly_issued"]).alias("issued"))

    issued = fold_months(months, KEY, {"issued": F.first(z("issued_0"))}, step)
    act = F.col("total_issued") * F.col("activation_rate")
    return (
        issued.drop("issued_0").withColumnRenamed("issued", "total_issued")
        .withColumn("total_activated", act)
        .withColumn("retail", F.col("total_activated") * F.col("retail_spend_per_activated"))
        .withColumn("onl", F.col("total_activated") * F.col("onl_spend_per_activated"))
        .withColumn("cash", F.col("total_activated") * F.col("cash_spend_per_activated"))
        .withColumn("total_spend", F.col("retail") + F.col("onl") + F.col("cash"))
    )


def card_stock(inputs: Inputs) -> DataFrame:
    """Cards in force and active cards per month."""
    return card_stock_table(inputs).select(*KEY, "t", "total_issued", "total_activated")


def card_spend(inputs: Inputs) -> DataFrame:
    """Retail, online and cash spend of active cards per month, and their total."""
    return card_stock_table(inputs).select(*KEY, "t", "retail", "onl", "cash", "total_spend")


def card_instalment_sales_table(inputs: Inputs, stock: DataFrame) -> DataFrame:
    pf = card_portfolios(inputs)
    shares = member_values(inputs.member_rates, pf, "emi_by_tenor").where(F.col("t") >= 0)
    forecast = join_months(shares, stock.select(*KEY, "t", "emi_to_spending_pc", "total_spend"), "left").select(
        *KEY, F.col("member").alias("tenor"), "t",
        (z("emi_to_spending_pc") * z("total_spend") * F.col("value")).alias("new_sales"))
    history = member_values(inputs.member_rates, pf, "emi_new_historical_tenors").where(F.col("t") < 0).select(
        *KEY, F.col("member").alias("tenor"), "t", F.col("value").alias("new_sales"))
    return forecast.unionByName(history)


def card_instalment_sales(inputs: Inputs) -> DataFrame:
    """New instalment-plan sales per tenor: forecast from spend, history from the sheet."""
    return card_instalment_sales_table(inputs, card_stock_table(inputs))


@stage(store=False)
def card_instalment_table(inputs: Inputs) -> DataFrame:
    """Payment and balance per tenor and forecast month (n = months rounded half to even)."""
    pf = card_portfolios(inputs)
    terms = (
        inputs.tenor_terms.transform(by_portfolio, pf.select("portfolio_id"), "left_semi")
        .groupBy(*KEY, "tenor").agg(F.max("months").alias("months"), F.max("eop_historical").alias("eop_hist"))
        .withColumn("n", F.bround("months", 0).cast("int"))
    )
    sales = card_instalment_sales_table(inputs, card_stock_table(inputs))
    first = sales.groupBy(*KEY, "tenor").agg(F.min("t").alias("first_t"))
    tkey = [*KEY, "tenor"]
    dense = (
        terms.join(first, tkey, "left")
        .transform(by_portfolio, pf.select("portfolio_id", "num_months"))
        .select(*tkey, "n", "eop_hist",
                F.explode(F.sequence(F.least(F.coalesce("first_t", F.lit(0)), F.lit(0)),
                                     F.col("num_months") - 1)).alias("t"))
        .join(sales, [*tkey, "t"], "left")
        .withColumn("new_sales", z("new_sales"))
    )
    w = Window.partitionBy(*tkey).orderBy("t")
    cum = dense.withColumn("cum", F.sum("new_sales").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    back = cum.select(*tkey, F.col("t").alias("back_t"), F.col("cum").alias("cum_back"))
    months = cum.where(F.col("t") >= 0)
    joined = months.join(
        back,
        (months.portfolio_id == back.portfolio_id) & (months.scenario == back.scenario)
        & (months.tenor == back.tenor) & (back.back_t == months.t - months.n),
        "left",
    ).select(months["*"], "cum_back")
    pay = div(F.col("cum") - z("cum_back"), F.col("n"))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return (
        joined.withColumn("payment", pay)
        .withColumn("balance", F.when(F.col("n") != 0, z("eop_hist") + F.sum(F.col("new_sales") - F.col("payment"))
                                      .over(running)))
    )


def card_instalment_balances(inputs: Inputs) -> DataFrame:
    """Instalment payment and outstanding balance per tenor and forecast month."""
    return card_instalment_table(inputs).select(
        *KEY, "tenor", "t", "payment", "balance")


def card_fees_from_mix(inputs: Inputs) -> DataFrame:
    """Earlier fee rule: net fee income as interchange income times 100/59."""
    s = card_stock_table(inputs)
    ic = F.col("total_activated") * (F.col("retail_spend_per_activated") + F.col("onl_spend_per_activated")) \
        * F.col("interchange_rate")
    return s.select(*KEY, "t", ic.alias("interchange"), (ic * 100 / 59).alias("nfi"))


# ---------------------------------------------------------------- ladder and income

def _ladder_rates(inputs: Inputs, sheet: str = "netflow_rate_enr", mean_months: int = 1) -> DataFrame:
    rows = member_values(inputs.member_rates, card_portfolios(inputs), sheet)
    if mean_months > 1:
        w = Window.partitionBy(*KEY, "member").orderBy("t").rangeBetween(1 - mean_months, 0)
        rows = rows.withColumn("value", F.avg("value").over(w))
    return member_array(rows, [*KEY, "t"], "member", "value", CARD_BUCKETS, "a")


def _opening(inputs: Inputs) -> DataFrame:
    seeds = opening_balance_seeds(inputs.opening_balances, card_portfolios(inputs)).where(F.col("t") == -1)
    return seeds.groupBy("portfolio_id").agg(
        F.array(*[z(F.sum(F.when(F.col("bucket") == b, F.col("balance")))) for b in CARD_BUCKETS]).alias("open_1"))


@stage
def card_ladder(inputs: Inputs, earlier_rules: bool = False) -> DataFrame:
    """Card months with the 16 bucket balances ``E`` after the current-bucket roll and the ladder.

    B0 = (B0[t-1] + spend not put on instalments)·revolving_rate + all
    instalment balances; bucket k = bucket k-1 of last month times its
    netflow rate this month.  Nothing stays in an overdue bucket.
    """
    stock = card_stock_table(inputs)
    with_instalments = not earlier_rules
    ladder = _ladder_rates(inputs, mean_months=12 if earlier_rules else 1)
    if with_instalments:
        inst = card_instalment_table(inputs).groupBy(*KEY, "t").agg(F.sum("balance").alias("emi_balance"))
        stock = stock.join(inst, [*KEY, "t"], "left").withColumn("emi_balance", z("emi_balance"))
        revolving_spend = F.col("total_spend") * (1 - F.col("emi_to_spending_pc"))
    else:
        stock = stock.withColumn("emi_balance", F.lit(0.0))
        revolving_spend = F.col("total_spend")
    zeros = F.array_repeat(F.lit(0.0), NC)
    x = (
        stock.withColumn("revolving_spend", revolving_spend)
        .transform(by_portfolio, _opening(inputs), "left")
        .join(ladder, [*KEY, "t"], "left")
        .withColumn("a", F.coalesce("a", zeros))
    )

    def step(s, xx):
        ep = s["E"]
        b0 = (F.element_at(ep, 1) + xx["revolving_spend"]) * xx["revolving_rate"] + xx["emi_balance"]
        rest = [F.element_at(ep, k) * F.element_at(xx["a"], k) for k in range(1, NC)]
        return F.struct(F.array(b0, *rest).alias("E"))

    return fold_months(x, KEY, {"E": F.first(F.coalesce("open_1", zeros)).cast("array<double>")}, step).drop("a")


def _bucket_sum(lo: int, hi: int) -> F.Column:
    return sum(F.element_at("E", k + 1) for k in range(lo, hi + 1))


@stage(store=False)
def card_income(inputs: Inputs, earlier_rules: bool = False) -> DataFrame:
    """Ladder months with eop, adb, interest, the fee lines, costs, nfi and toi."""
    df = card_ladder(inputs, earlier_rules)
    w = Window.partitionBy(*KEY).orderBy("t")
    opening_eop = sum(F.element_at(F.coalesce("open_1", F.array_repeat(F.lit(0.0), NC)), k + 1) for k in range(4))
    days, bd = F.col("days"), F.col("billing_day")

    def mix(a, b):
        return div(a * bd + b * (days - bd), days)

    df = (
        df.withColumn("eop", _bucket_sum(0, 3))
        .withColumn("prev_eop", F.coalesce(F.lag("eop").over(w), opening_eop))
        .withColumn("adb", mix(F.col("prev_eop"), F.col("eop")))
    )
    if earlier_rules:
        late = mix(_bucket_sum(1, 2), _bucket_sum(1, 3))
        cash = F.col("cash") * (1 - F.col("revolving_rate"))
        cii = acc(F.col("adb") + late / 2 + cash, "cii_rate", days) * F.col("revolving_rate")
    else:
        late = mix(_bucket_sum(1, 12), _bucket_sum(1, 13))
        normal = acc(F.col("adb") + late / 2 + F.col("cash"), "cii_rate", days)
        cii = normal * F.col("revolving_rate") + F.col("emi_balance") * F.col("emi_rate")
    df = df.withColumn("nii", cii - acc("adb", "ftp_rate", days))
    ic = (F.col("retail") + F.col("onl")) * F.col("interchange_rate")
    df = df.withColumn("interchange_fee", ic)
    fees = {
        "annual_fee": F.col("annual_fee_rate") * (F.col("total_activated") * F.col("annual_renew_pc")
                                                   + F.col("monthly_issued") * F.col("activation_rate"))
        * (1 - F.col("annual_fee_waiver_for_new")),
        "late_payment_fee": F.col("late_payment_charge_rate") * _bucket_sum(1, 3),
        "fx_fee": F.col("fx_fee_rate") * F.col("total_spend") * F.col("oversea_spending_pc"),
        "cash_advance_fee": F.col("cash_advance_rate") * F.col("cash"),
        "installment_fee": div(F.col("interchange_fee") * F.col("installment_to_gross"), F.col("interchange_to_gross")),
        "misc_fee": div(F.col("interchange_fee") * F.col("misc_to_gross"), F.col("interchange_to_gross")),
        "mc_expense": -F.col("interchange_fee") * F.col("mcbs_to_interchange"),
        "mc_guarantee": -F.col("mc_guarantee_rate") * F.col("total_issued"),
        "sms_expense": -F.col("sms_banking_rate") * F.col("total_activated"),
        "reward_expense": -F.col("customer_reward_rate") * F.col("total_spend"),
    }
    df = df.withColumns(fees)
    if earlier_rules:
        nfi = F.col("interchange_fee") * 100 / 59
    else:
        nfi = F.col("interchange_fee") + sum(F.col(k) for k in fees)
    return df.withColumn("nfi", nfi).withColumn("toi", F.col("nii") + F.col("nfi"))


def card_provision(inputs: Inputs, income: DataFrame, earlier_rules: bool = False) -> DataFrame:
    """Provision charge: change in good-bank stock plus B4 (B6 under the earlier rules) at last month's rate.

    Cards load no balance for t = -2, so month 0 expenses the whole opening stock.
    """
    bb = 6 if earlier_rules else 4
    months = income.select(*KEY, "t", F.array(*[F.element_at("E", k + 1) for k in range(4)]).alias("gb"),
                           F.element_at("E", bb + 1).alias("to_bb"))
    zeros = F.array_repeat(F.lit(0.0), NC)
    seeds = income.where(F.col("t") == 0).select(
        *KEY, F.inline(F.array(
            F.struct(F.lit(-2).alias("t"), zeros.alias("v")),
            F.struct(F.lit(-1).alias("t"), F.coalesce("open_1", zeros).alias("v")),
        ))
    ).select(*KEY, "t", F.array(*[F.element_at("v", k + 1) for k in range(4)]).alias("gb"),
             F.element_at("v", bb + 1).alias("to_bb"))
    q = risk_rate_arrays(inputs, "creditcard")
    if earlier_rules:
        q = _earlier_rates(inputs)
    return provision_charge(months.unionByName(seeds), q, KEY)


def _earlier_rates(inputs: Inputs) -> DataFrame:
    """Earlier card rates: one 12-month mean of 'netflow_rate_enr' feeds the default probability."""
    from budgetry.operators.provision import PD_DEPTH, FIRST_PROVISION_MONTH, loss_given_default
    rows = member_values(inputs.member_rates, card_portfolios(inputs), "netflow_rate_enr")
    w = Window.partitionBy(*KEY, "member").orderBy("t").rangeBetween(-11, 0)
    rows = rows.withColumn("a", F.avg("value").over(w)).where(
        (F.col("ord") < PD_DEPTH) & (F.col("t") >= FIRST_PROVISION_MONTH))
    down = Window.partitionBy(*KEY, "t").orderBy(F.col("ord").desc()).rowsBetween(Window.unboundedPreceding, 0)
    pd_ = rows.select(*KEY, "t", "member", F.product("a").over(down).alias("pd"))
    q = pd_.join(loss_given_default(inputs, ("creditcard",)), [*KEY, "t"]).select(
        *KEY, "t", "member", (F.col("pd") * F.col("lgd")).alias("q"))
    members = ["B0", "B1", "B2", "B3", "B6"]
    wide = q.groupBy(*KEY, "t").agg(*[F.max(F.when(F.col("member") == m, F.col("q"))).alias(m) for m in members])
    return wide.select(*KEY, "t", F.array(*[F.col(m) for m in members[:4]]).alias("q_gb"), F.col("B6").alias("q_bb"))


@stage(store=False)
def card_provision_table(inputs: Inputs, earlier_rules: bool = False) -> DataFrame:
    return card_provision(inputs, card_income(inputs, earlier_rules), earlier_rules)


@stage(store=False)
def card_forecast(inputs: Inputs, earlier_rules: bool = False) -> DataFrame:
    """Monthly card forecast: balances, income, provision, cards and spend."""
    income = card_income(inputs, earlier_rules)
    prov = card_provision_table(inputs, earlier_rules)
    return income.join(prov, [*KEY, "t"], "left").select(*KEY, "t", "month", *CARD_METRICS)


def card_current_balance(inputs: Inputs) -> DataFrame:
    """Current-bucket (B0) balance per month, with the spend and instalment balance feeding it."""
    return card_ladder(inputs).select(*KEY, "t", "revolving_spend", "emi_balance",
                                      F.element_at("E", 1).alias("current_balance"))


def card_delinquency_ladder(inputs: Inputs) -> DataFrame:
    """Balance of each of the 16 ladder buckets per month, with the month's good-bank eop."""
    df = card_ladder(inputs)
    eop = _bucket_sum(0, 3)
    return df.select(*KEY, "t", eop.alias("eop"), F.inline(F.array(*[
        F.struct(F.lit(b).alias("bucket"), F.lit(k).alias("ord"), F.element_at("E", k + 1).alias("balance"))
        for k, b in enumerate(CARD_BUCKETS)])))


def card_average_balance(inputs: Inputs) -> DataFrame:
    return card_income(inputs).select(*KEY, "t", "prev_eop", "eop", "adb")


def card_net_interest(inputs: Inputs) -> DataFrame:
    return card_income(inputs).select(*KEY, "t", "adb", "emi_balance", "nii")


CARD_FEES = ["interchange_fee", "annual_fee", "late_payment_fee", "fx_fee", "cash_advance_fee", "installment_fee",
             "misc_fee"]
CARD_COSTS = ["mc_expense", "mc_guarantee", "sms_expense", "reward_expense"]


def card_fee_income(inputs: Inputs) -> DataFrame:
    """The seven gross fee lines per month."""
    return card_income(inputs).select(*KEY, "t", *CARD_FEES)


def card_net_fees(inputs: Inputs) -> DataFrame:
    """The four fee costs (negative), net fee income and total operating income per month."""
    return card_income(inputs).select(*KEY, "t", *CARD_COSTS, "nfi", "toi")


def card_revolving_only(inputs: Inputs) -> DataFrame:
    """Earlier card rules: no instalments, a 12-month-mean ladder that also drives default
    probability, a narrower late balance, cash interest on the non-revolving share and B6 as bad bank."""
    return card_forecast(inputs, earlier_rules=True)
