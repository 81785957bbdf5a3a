"""Loan model: new sales, principal schedules, promotions, the balance fold and income.

Each loan portfolio has two books, ``new`` (lending made inside the plan)
and ``old`` (the book at the plan's start).  Books and scenarios are part
of the key, so one plan forecasts every book of every portfolio at once.

Everything that does not depend on last month's *result* (new sales,
principal due on new lending, promotion-weighted rates) is computed with
joins and windows first.  The month-to-month balance roll (migration
between delinquency buckets, scheduled payments, prepayment) and the new
book's blended yield are two folds (see ``fold_months``), partitioned by
(portfolio, scenario, book).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetry.functions import GOOD_BANK, LOAN_BUCKETS, acc, div, fold_months, let, member_array, pivot_max, z
from budgetry.operators.migration import forecast_rates, opening_vectors
from budgetry.operators.provision import provision_charge, risk_rate_arrays
from budgetry.sources.cells import KEY, drivers_on_months, member_values
from budgetry.sources.portfolios import by_portfolio, of_class
from budgetry.sources.tables import Inputs, stage

BOOKS = ["new", "old"]
BOOK_KEY = [*KEY, "book"]

# Drivers read from each book's 'other_inputs_<book>' sheet.
LOAN_DRIVERS = [
    "disbursement", "newsale_to_bb_rate", "tenor", "system_payment_forecast", "unpaid_by_schedule_rate",
    "early_termination_rate", "enr_to_bb_historical", "cii_rate_n0_ovd", "cii_rate_ovd_paid_adjust",
    "cii_rate_ovd_n0_adjust", "cii_rate_ovd_bb", "ftp_rate_n0_ovd", "ftp_rate_ovd_paid", "ftp_rate_ovd_n0",
    "ftp_rate_ovd_bb", "prepayment_fee_rate", "nii_commission_rate", "other_nii_limit", "other_nii_other",
    "nfi_to_disbursement", "grace_period", "lifetime_interest", "ftp_newsale_adjust",
    "cii_rate_n0_n0_oldbook", "ftp_rate_n0_n0_oldbook",
]
NEW_SALE_TARGETS = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other"]
OVERDUE = ["B1A", "B1B", "B2", "B3"]          # buckets repaid by their pay-off rate
OVERDUE_10 = ["B1B", "B2", "B3"]              # overdue by more than ten days
IDX = {b: i for i, b in enumerate(LOAN_BUCKETS)}
NB = len(LOAN_BUCKETS)


def loan_portfolios(inputs: Inputs) -> DataFrame:
    return of_class(inputs.portfolios, "loan")


@stage
def book_drivers(inputs: Inputs) -> DataFrame:
    """Drivers of both books on dense months (history included), missing and blank as 0.

    Adds ``cum_disbursement`` (running sum from the first supplied month),
    ``prev_disbursement`` (disbursement of t - 1) and ``payment_rule``.
    """
    pf = loan_portfolios(inputs)
    sheets = [f"other_inputs_{b}" for b in BOOKS]
    cells = inputs.driver_cells.where(F.col("sheet").isin(*sheets)).withColumns({
        "book": F.substring_index("sheet", "_", -1), "sheet": F.lit("other_inputs")})
    d = drivers_on_months(cells, pf, "other_inputs", LOAN_DRIVERS, BOOK_KEY)
    w = Window.partitionBy(*BOOK_KEY).orderBy("t")
    return (
        d.withColumn("cum_disbursement", F.sum("disbursement").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev_disbursement", F.coalesce(F.lag("disbursement").over(w), F.lit(0.0)))
        .withColumn("prev_cum_disbursement",
                    F.coalesce(F.lag("cum_disbursement").over(w), F.lit(0.0)))
        .transform(by_portfolio, pf.select("portfolio_id", "payment_rule", "num_months"))
    )


def loan_drivers(inputs: Inputs, book: str = "new") -> DataFrame:
    """One book's rows of ``book_drivers``."""
    return book_drivers(inputs).where(F.col("book") == book).drop("book")


def cumulative_disbursement(inputs: Inputs) -> DataFrame:
    """Running total of new-book disbursement over the supplied months, history included."""
    pf = loan_portfolios(inputs)
    rows = (
        inputs.driver_cells.where((F.col("sheet") == "other_inputs_new") & (F.col("driver") == "disbursement"))
        .transform(by_portfolio, pf.select("portfolio_id"), "left_semi")
        .groupBy(*KEY, "t").agg(F.max(z("value")).alias("disbursement"))
    )
    w = Window.partitionBy(*KEY).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*KEY, "t", F.sum("disbursement").over(w).alias("cum_disbursement"))


def new_sale_rates(inputs: Inputs, product_class: str = "loan") -> DataFrame:
    """Rates of the 'new_sale' row per key and month, one column per target bucket (``r_<bucket>``).

    Loans keep the sheet sign; overdrafts take minus the sheet rate.  Absent or blank is 0.
    """
    pf = of_class(inputs.portfolios, product_class).select("portfolio_id")
    sign = -1.0 if product_class == "overdraft" else 1.0
    rows = (
        inputs.flow_rates.where(F.col("from_bucket") == "new_sale")
        .transform(by_portfolio, pf, "left_semi")
    )
    wide = pivot_max(rows, [*KEY, "t"], "to_bucket", z("rate"), LOAN_BUCKETS)
    return wide.selectExpr(*KEY, "t", *[f"coalesce(`{b}`, 0D) * {sign!r} AS `r_{b}`" for b in LOAN_BUCKETS])


def _forecast_months(d: DataFrame) -> DataFrame:
    return d.where((F.col("t") >= 0) & (F.col("t") < F.col("num_months")))


def _with_new_sales(d: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds nbb, n_<bucket> for the seven target buckets and n_n0 (new sales landing in B0/B1A)."""
    d = d.join(rates, [*KEY, "t"], "left")
    D = F.col("disbursement")
    d = d.withColumn("nbb", F.col("newsale_to_bb_rate") * D)
    for b in NEW_SALE_TARGETS[1:]:
        d = d.withColumn(f"n_{b}", D * z(f"r_{b}"))
    return (
        d.withColumn("n_B0", D - sum(F.col(f"n_{b}") for b in OVERDUE) + F.col("nbb"))
        .withColumn("n_n0", D + F.col("nbb") - sum(F.col(f"n_{b}") for b in OVERDUE_10))
    )


def loan_new_sales(inputs: Inputs) -> DataFrame:
    """New-book disbursement split over the buckets it lands in, with the bad-bank share.

    ``amount`` is D times the new-sale rate for B1A..other; B0 takes the
    rest of D less the overdue shares, plus ``nbb`` (the negative bad-bank share).
    """
    d = _with_new_sales(_forecast_months(loan_drivers(inputs, "new")), new_sale_rates(inputs))
    return d.select(
        *KEY, "t",
        F.inline(F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"n_{b}").alias("amount"))
                           for b in NEW_SALE_TARGETS])),
        "nbb", "n_n0",
    )


# ---------------------------------------------------------------- principal due on new lending

def _equal_principal(d: DataFrame, grace: bool = True) -> DataFrame:
    """I = I[t-1] + D[t-1]/tenor, reset to 0 in grace months; NULL (tenor 0) propagates until a reset.

    The earlier rule (``grace=False``) has no grace months.
    """
    months = _forecast_months(d)

    def step(s, x):
        grows = s["principal"] + div(x["prev_disbursement"], x["tenor"])
        if not grace:
            return F.struct(grows.alias("principal"))
        return F.struct(F.when(x["t"] < x["grace_period"], F.lit(0.0)).otherwise(grows).alias("principal"))

    months = months.select(*KEY, "t", "grace_period", "prev_disbursement", "tenor")
    return fold_months(months, KEY, {"principal": F.lit(0.0)}, step).select(*KEY, "t", "principal")


def _annuity_principal(d: DataFrame, periodic: bool = False) -> Column:
    """Principal part of an equal monthly instalment.

    The current rule uses i = lifetime_interest/12, per = (t+1)/2 and the
    running disbursement up to t - 1.  The earlier ``periodic`` rule uses
    the annual rate as the periodic rate, per = t/2, disbursement up to t
    and the opposite sign.
    """
    if periodic:
        i, per, pv, sign = F.col("lifetime_interest"), F.col("t") / 2, F.col("cum_disbursement"), -1.0
    else:
        i, per, pv, sign = F.col("lifetime_interest") / 12, (F.col("t") + 1) / 2, F.col("prev_cum_disbursement"), 1.0
    n = F.col("tenor")
    annuity = div(pv * i * F.pow(1 + i, per - 1), F.pow(1 + i, n) - 1)
    value = F.when(n == 0, F.lit(None).cast("double")).when(i == 0, div(pv, n)).otherwise(annuity)
    return value * F.lit(sign)


def _bullet_principal(d: DataFrame) -> DataFrame:
    """D[t - tenor] once t reaches the tenor (and the grace period); 0 before."""
    src = d.select(*KEY, F.col("t").alias("src_t"), F.col("disbursement").alias("src_disbursement"))
    months = _forecast_months(d)
    joined = months.join(
        src,
        (months.portfolio_id == src.portfolio_id) & (months.scenario == src.scenario)
        & (src.src_t == months.t - months.tenor),
        "left",
    ).select(months["*"], "src_disbursement")
    due = (F.col("t") < F.col("grace_period")) | (F.col("t") < F.col("tenor"))
    return joined.withColumn("principal", F.when(due, F.lit(0.0)).otherwise(z("src_disbursement")))


@stage(store=False)
def principal_schedule(inputs: Inputs) -> DataFrame:
    """Principal due on new lending per (portfolio, scenario, t >= 0) by each portfolio's payment rule."""
    d = loan_drivers(inputs, "new")
    months = _forecast_months(d)
    eqp = _equal_principal(d.where(F.col("payment_rule") == "eqp"))
    emi = (months.where(F.col("payment_rule") == "emi")
           .select(*KEY, "t", F.when(F.col("t") < F.col("grace_period"), F.lit(0.0))
                   .otherwise(_annuity_principal(months)).alias("principal")))
    bullet = _bullet_principal(d.where(F.col("payment_rule") == "bullet")).select(*KEY, "t", "principal")
    return eqp.select(*KEY, "t", "principal").unionByName(emi).unionByName(bullet)


@stage(store=False)
def earlier_principal_schedule(inputs: Inputs) -> DataFrame:
    """Earlier rule for principal due on new lending: equal principal parts without grace months,
    otherwise the periodic-rate annuity (negative, as the earlier model booked it)."""
    d = loan_drivers(inputs, "new")
    eqp = _equal_principal(d.where(F.col("payment_rule") == "eqp"), grace=False).select(*KEY, "t", "principal")
    months = _forecast_months(d.where(F.col("payment_rule") != "eqp"))
    return eqp.unionByName(months.select(*KEY, "t", _annuity_principal(months, periodic=True).alias("principal")))


def loan_equal_principal(inputs: Inputs) -> DataFrame:
    d = loan_drivers(inputs, "new").where(F.col("payment_rule") == "eqp")
    return _equal_principal(d).select(*KEY, "t", "principal")


def loan_annuity_principal(inputs: Inputs) -> DataFrame:
    d = _forecast_months(loan_drivers(inputs, "new").where(F.col("payment_rule") == "emi"))
    return d.select(*KEY, "t", F.when(F.col("t") < F.col("grace_period"), F.lit(0.0))
                    .otherwise(_annuity_principal(d)).alias("principal"))


def loan_periodic_rate_annuity(inputs: Inputs) -> DataFrame:
    """Earlier annuity rule for every loan not repaid in equal principal parts; no grace period."""
    d = _forecast_months(loan_drivers(inputs, "new").where(F.col("payment_rule") != "eqp"))
    return d.select(*KEY, "t", _annuity_principal(d, periodic=True).alias("principal"))


def loan_bullet_principal(inputs: Inputs) -> DataFrame:
    pf = loan_portfolios(inputs)
    with_tenor = (
        inputs.driver_cells.where((F.col("sheet") == "other_inputs_new") & (F.col("driver") == "tenor"))
        .transform(by_portfolio, pf.select("portfolio_id"), "left_semi").select(*KEY, "t").distinct()
    )
    d = loan_drivers(inputs, "new").where(F.col("payment_rule") == "bullet")
    return _bullet_principal(d).join(with_tenor, [*KEY, "t"], "left_semi").select(*KEY, "t", "principal")


# ---------------------------------------------------------------- promotions

def _promo_terms(inputs: Inputs) -> DataFrame:
    """Each promotion's terms, copies once.

    Joined without a broadcast: every loan portfolio and scenario has its own
    terms, whose few distinct values make the table look small to Spark.
    """
    return inputs.promo_terms.groupBy(*KEY, "promo").agg(
        F.max("promo_time").alias("promo_time"), F.max("postpromo").alias("postpromo"),
        F.max("ftp_rate_promo").alias("ftp_rate_promo"), F.max("ftp_rate_postpromo").alias("ftp_rate_postpromo"),
    ).hint("merge")


def _promo_sheet(inputs: Inputs, sheet: str, name: str) -> DataFrame:
    rows = member_values(inputs.member_rates, loan_portfolios(inputs), sheet)
    return rows.select(*KEY, F.col("member").alias("promo"), "t", F.col("value").alias(name))


def loan_promo_sales(inputs: Inputs) -> DataFrame:
    """New-book disbursement allocated over promotions (shares not normalised), with promo terms."""
    shares = _promo_sheet(inputs, "promo_proportion", "share").where(F.col("t") >= 0)
    d = loan_drivers(inputs, "new").select(*KEY, "t", "disbursement")
    terms = _promo_terms(inputs).select(*KEY, "promo", "promo_time", "postpromo")
    return (
        shares.join(d, [*KEY, "t"], "left")
        .join(terms, [*KEY, "promo"], "left")
        .select(*KEY, "t", "promo", (z("disbursement") * F.col("share")).alias("sales"), "promo_time", "postpromo")
    )


@stage(store=False)
def _new_sale_rates(inputs: Inputs) -> DataFrame:
    """y_new and f_new per (portfolio, scenario, t) of the new book's forecast months."""
    d = loan_drivers(inputs, "new")
    months = _forecast_months(d).select(*KEY, "t", "disbursement")
    shares = _promo_sheet(inputs, "promo_proportion", "share")
    cii = _promo_sheet(inputs, "cii_rate_promo", "cii_rate_promo")
    terms = _promo_terms(inputs).select(*KEY, "promo", "ftp_rate_promo")
    sales = shares.join(months, [*KEY, "t"]).withColumn("dp", F.col("share") * F.col("disbursement"))
    y = sales.join(cii, [*KEY, "promo", "t"]).groupBy(*KEY, "t").agg(
        F.sum(F.col("cii_rate_promo") * F.col("dp")).alias("y_sum"))
    f = sales.join(terms, [*KEY, "promo"]).groupBy(*KEY, "t").agg(
        F.sum(z("ftp_rate_promo") * F.col("dp")).alias("f_sum"))
    D = F.col("disbursement")
    return (
        months.join(y, [*KEY, "t"], "left").join(f, [*KEY, "t"], "left")
        .select(*KEY, "t",
                F.when(D == 0, F.lit(0.0)).otherwise(z(div(z("y_sum"), D))).alias("y_new"),
                F.when(D == 0, F.lit(0.0)).otherwise(z(-div(z("f_sum"), D))).alias("f_new"))
    )


def loan_new_sale_rates(inputs: Inputs) -> DataFrame:
    return _new_sale_rates(inputs)


@stage(store=False)
def _promo_repricing(inputs: Inputs) -> DataFrame:
    """y_step and f_step per (portfolio, scenario, t) of the new book's forecast months."""
    d = loan_drivers(inputs, "new")
    months = _forecast_months(d).select(*KEY, "t", "prev_cum_disbursement")
    terms = _promo_terms(inputs).withColumn("promo_time", F.coalesce("promo_time", F.lit(0)))
    dp = (
        _promo_sheet(inputs, "promo_proportion", "share")
        .join(d.select(*KEY, "t", "disbursement"), [*KEY, "t"])
        .select(*KEY, "promo", F.col("t").alias("src_t"), (F.col("share") * F.col("disbursement")).alias("dp"))
    )
    cii = _promo_sheet(inputs, "cii_rate_promo", "cii_rate_promo")
    live = (
        months.join(terms, KEY)
        .where((F.col("t") >= F.col("promo_time")) & (F.col("t") > 0) & (F.col("prev_cum_disbursement") != 0))
        .withColumn("src_t", F.col("t") - F.col("promo_time"))
        .join(dp, [*KEY, "promo", "src_t"], "left")
        .join(cii, [*KEY, "promo", "t"], "left")
        .withColumn("w", z("dp") / F.col("prev_cum_disbursement"))
    )
    steps = live.groupBy(*KEY, "t").agg(
        F.sum(F.col("w") * (F.col("postpromo") - z("cii_rate_promo"))).alias("y_step"),
        F.sum(F.col("w") * (F.col("ftp_rate_promo") - F.col("ftp_rate_postpromo"))).alias("f_step"),
    )
    return months.join(steps, [*KEY, "t"], "left").select(
        *KEY, "t", z("y_step").alias("y_step"), z("f_step").alias("f_step"))


def loan_promo_repricing(inputs: Inputs) -> DataFrame:
    return _promo_repricing(inputs)


# ---------------------------------------------------------------- the balance fold

def _arr_at(a: Column, i) -> Column:
    return F.element_at(a, i + 1)


def _outflows(rates: Column, e: Column) -> Column:
    """out[i] = E[i] * sum_j r[i, j] over a 64-element from-major rate array."""
    return F.transform(e, lambda v, i: v * F.aggregate(F.slice(rates, i * NB + 1, NB), F.lit(0.0),
                                                       lambda s, r: s + r))


def _inflows(rates: Column, e: Column) -> Column:
    """in[j] = sum_i r[i, j] * E[i]."""
    idx = F.sequence(F.lit(0), F.lit(NB - 1))
    return F.transform(idx, lambda j: F.aggregate(
        idx, F.lit(0.0), lambda s, i: s + F.element_at(rates, i * NB + j + 1) * F.element_at(e, i + 1)))


def _loan_step(variant_opening_prepayment: bool):
    def step(s: Column, x: Column) -> Column:
        ep = s["E"]
        rates = x["rates"]
        return let(_outflows(rates, ep), lambda out: let(_inflows(rates, ep), lambda inn: _loan_month(
            s, x, ep, out, inn, variant_opening_prepayment)))
    return step


def _loan_month(s, x, ep, out, inn, opening_prepayment: bool) -> Column:
    """One month of a loan book: scheduled payment, prepayment, pay-offs, new sales, balances."""
    tenor = x["tenor"]
    if opening_prepayment:
        # Earlier rule: the adjustment takes this month's B0 flows, prepayment ignores the schedule.
        flows_b0 = _arr_at(inn, 0) - _arr_at(out, 0)
    else:
        flows_b0 = _arr_at(s["inn"], 0) - _arr_at(s["out"], 0)
    adj_value = s["adj"] + div(flows_b0 - s["prepay"], tenor)

    def rest(adj, due_v, prepay_v):
        p = F.array(
            -due_v - prepay_v,
            *[_arr_at(x["po"], IDX[b]) * _arr_at(ep, IDX[b]) for b in OVERDUE],
            F.lit(0.0), F.lit(0.0), F.lit(0.0),
        )
        D = x["D"]
        nr = [D * F.element_at(x["rates"], IDX["new_sale"] * NB + IDX[b] + 1) for b in LOAN_BUCKETS]
        n0 = D - (nr[1] + nr[2] + nr[3] + nr[4]) + x["nbb"]
        return let(p, lambda pv: let(F.array(n0, *nr[1:]), lambda n: F.struct(
            F.array(*[
                (_arr_at(ep, i) - _arr_at(out, i) + _arr_at(inn, i) + _arr_at(pv, i) + _arr_at(n, i))
                if i < len(GOOD_BANK) else F.lit(0.0)
                for i in range(NB)
            ]).alias("E"),
            ep.alias("Eprev"), out.alias("out"), inn.alias("inn"), pv.alias("p"),
            adj.alias("adj"), prepay_v.alias("prepay"), due_v.alias("due"),
        )))

    def prepayment(due_v):
        if opening_prepayment:
            return _arr_at(ep, 0) * x["etr"]
        return (_arr_at(ep, 0) - due_v) * x["etr"]

    return let(adj_value, lambda adj: let(
        (x["spf"] + adj + x["principal"]) * (1 - x["unpaid"]),
        lambda due_v: let(prepayment(due_v), lambda prepay_v: rest(adj, due_v, prepay_v))))


def _loan_fold_inputs(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    months = _forecast_months(book_drivers(inputs)).transform(
        by_portfolio, _opening(inputs, -1), "left", ("portfolio_id", "book"))
    rates = forecast_rates(inputs, "loan")
    paid_off = member_array(member_values(inputs.member_rates, loan_portfolios(inputs), "paid_off_rate"),
                            [*KEY, "t"], "member", "value", LOAN_BUCKETS, "po")
    principal = earlier_principal_schedule(inputs) if opening_prepayment else principal_schedule(inputs)
    months = months.join(principal.withColumn("book", F.lit("new")), [*BOOK_KEY, "t"], "left")
    zeros64 = F.array_repeat(F.lit(0.0), NB * NB)
    zeros8 = F.array_repeat(F.lit(0.0), NB)
    return (
        months.join(rates, [*KEY, "t"], "left").join(paid_off, [*KEY, "t"], "left")
        .select(
            *BOOK_KEY, "t", "month", "days", "disbursement", "open_1",
            F.coalesce("rates", zeros64).alias("rates"), F.coalesce("po", zeros8).alias("po"),
            F.col("disbursement").alias("D"), (F.col("newsale_to_bb_rate") * F.col("disbursement")).alias("nbb"),
            "tenor", F.col("system_payment_forecast").alias("spf"),
            F.col("unpaid_by_schedule_rate").alias("unpaid"), F.col("early_termination_rate").alias("etr"),
            z("principal").alias("principal"),
        )
    )


def _opening(inputs: Inputs, t: int) -> DataFrame:
    return opening_vectors(inputs, t).withColumnRenamed("opening", f"open_{-t}")


@stage
def loan_bucket_fold(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    """Balances and movements per (portfolio, scenario, book, t >= 0).

    Columns: E, Eprev, out, inn, p (arrays over the 8 buckets in sheet
    order), adj, prepay, due, plus the month's inputs.  Buckets outside the
    good bank take their opening balance in month 0 only and carry 0 after.
    """
    x = _loan_fold_inputs(inputs, opening_prepayment)
    zeros8 = F.array_repeat(F.lit(0.0), NB)
    seed = {
        "E": F.first(F.coalesce("open_1", zeros8)).cast("array<double>"),
        "Eprev": F.first(zeros8).cast("array<double>"),
        "out": F.first(zeros8).cast("array<double>"),
        "inn": F.first(zeros8).cast("array<double>"),
        "p": F.first(zeros8).cast("array<double>"),
        "adj": F.lit(0.0), "prepay": F.lit(0.0), "due": F.lit(0.0),
    }
    return fold_months(x, BOOK_KEY, seed, _loan_step(opening_prepayment))


def loan_bucket_balances(inputs: Inputs) -> DataFrame:
    """Month-end balance per bucket and book; buckets outside the good bank are NULL after month 0."""
    return loan_bucket_fold(inputs).select(
        *BOOK_KEY, "t",
        F.inline(F.array(*[
            F.struct(F.lit(b).alias("bucket"), F.lit(i).alias("ord"),
                     (_arr_at(F.col("E"), i) if i < len(GOOD_BANK) else F.lit(None).cast("double")).alias("balance"))
            for i, b in enumerate(LOAN_BUCKETS[:-1])
        ])),
    )


def _m(i: str, j: str) -> Column:
    """Flow from bucket i to bucket j this month: r[i, j] * E[i, t-1]."""
    return F.element_at("rates", IDX[i] * NB + IDX[j] + 1) * _arr_at(F.col("Eprev"), IDX[i])


def _at(c: str, b: str) -> Column:
    return _arr_at(F.col(c), IDX[b])


def with_movements(fold: DataFrame) -> DataFrame:
    """Adds the balance movement parts and the six average-balance parts of each book-month."""
    stay = {b: _at("Eprev", b) + _at("p", b) - _at("out", b) for b in LOAN_BUCKETS}
    to_n0 = {"B0": stay["B0"] + _m("B0", "B1A"), "B1A": stay["B1A"] + _m("B1A", "B0")}
    for b in OVERDUE_10:
        to_n0[b] = _m(b, "B0") + _m(b, "B1A")
    to_ovd = {b: sum(_m(b, j) for j in OVERDUE_10) for b in LOAN_BUCKETS}
    for b in OVERDUE_10:
        to_ovd[b] = to_ovd[b] + stay[b]
    p_half = {b: _at("p", b) / 2 for b in LOAN_BUCKETS}
    return fold.select(
        "*",
        sum(to_n0[b] for b in GOOD_BANK).alias("to_n0_gb"),
        (to_n0["B0"] + to_n0["B1A"] - p_half["B0"] - p_half["B1A"]).alias("n0_n0"),
        (to_ovd["B0"] + to_ovd["B1A"]).alias("n0_ovd"),
        (sum(to_ovd[b] for b in OVERDUE_10) - sum(p_half[b] for b in OVERDUE_10)).alias("ovd_paid"),
        (sum(stay[b] - _at("p", b) for b in OVERDUE_10) + _m("B3", "B1B") + _m("B3", "B2")
         + _m("B2", "B1B")).alias("upflow"),
        sum(to_n0[b] for b in OVERDUE_10).alias("ovd_n0"),
        (_at("inn", "B4+") - F.col("nbb")).alias("to_bb"),
        (F.col("D") / 2 + F.col("nbb") / 4).alias("newsale"),
        sum(_at("E", b) for b in GOOD_BANK).alias("eop"),
        (_at("E", "B0") + _at("E", "B1A")).alias("n0_eop"),
        (F.col("D") + F.col("nbb") - sum(F.col("D") * F.element_at("rates", IDX["new_sale"] * NB + IDX[b] + 1)
                                         for b in OVERDUE_10)).alias("n_n0"),
    ).withColumn("bb", F.col("to_bb") / 2).withColumn(
        "adb", F.col("n0_n0") + F.col("n0_ovd") + F.col("ovd_paid") + F.col("ovd_n0") + F.col("bb") + F.col("newsale"))


def loan_balance_movements(inputs: Inputs) -> DataFrame:
    """Per book-month: the parts of the balance that stay current, move overdue, cure or go to the bad bank."""
    return with_movements(loan_bucket_fold(inputs)).select(*BOOK_KEY, "t", "n0_n0", "n0_ovd", "ovd_paid", "upflow", "ovd_n0", "to_bb", "newsale", "eop")


def loan_average_balance(inputs: Inputs) -> DataFrame:
    return with_movements(loan_bucket_fold(inputs)).select(*BOOK_KEY, "t", "n0_n0", "n0_ovd", "ovd_paid", "ovd_n0", "bb", "newsale", "adb")


def _book_rates(inputs: Inputs, moves: DataFrame) -> DataFrame:
    """Adds the customer yield ``y`` and funding rate ``f`` of the n0 balance, and y_new / f_new.

    Old book: the sheet's old-book rates.  New book: y[0] = 0 and
    y = (sum_GB to_n0[t-1]·(y[t-1] + y_step) + n_n0[t-1]·y_new[t-1]) / (E[B0] + E[B1A])[t-1],
    likewise f; a zero denominator gives NULL from then on.
    """
    old = moves.where(F.col("book") == "old").withColumns({
        "y": F.col("cii_rate_n0_n0_oldbook"), "f": F.col("ftp_rate_n0_n0_oldbook"),
        "y_new": F.lit(0.0), "f_new": F.lit(0.0),
    })
    moves = moves.where(F.col("book") == "new")
    rates = _new_sale_rates(inputs).join(_promo_repricing(inputs), [*KEY, "t"])
    m = moves.join(rates, [*KEY, "t"], "left")
    w = Window.partitionBy(*BOOK_KEY).orderBy("t")
    prev = {c: F.lag(c).over(w) for c in ["to_n0_gb", "n_n0", "y_new", "f_new", "n0_eop"]}
    m = m.select(
        "*",
        div(prev["to_n0_gb"], prev["n0_eop"]).alias("_a"),
        div(prev["to_n0_gb"] * F.col("y_step") + prev["n_n0"] * prev["y_new"], prev["n0_eop"]).alias("_by"),
        div(prev["to_n0_gb"] * F.col("f_step") + prev["n_n0"] * prev["f_new"], prev["n0_eop"]).alias("_bf"),
    )

    def step(s, x):
        first = x["t"] == 0
        return F.struct(
            F.when(first, F.lit(0.0)).otherwise(x["_a"] * s["y"] + x["_by"]).alias("y"),
            F.when(first, F.lit(0.0)).otherwise(x["_a"] * s["f"] + x["_bf"]).alias("f"),
        )

    new = fold_months(m, BOOK_KEY, {"y": F.lit(0.0), "f": F.lit(0.0)}, step).drop("_a", "_by", "_bf")
    return new.unionByName(old, allowMissingColumns=True)


@stage
def loan_book_income(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    """Movements, rates, customer interest, funding cost and income of each book per month."""
    extra = book_drivers(inputs).select(
        *BOOK_KEY, "t", *[c for c in LOAN_DRIVERS if c not in ("disbursement", "tenor")], "prev_disbursement")
    moves = with_movements(loan_bucket_fold(inputs, opening_prepayment)).drop("rates", "po", "Eprev", "out", "inn", "p")
    m = _book_rates(inputs, moves.join(extra, [*BOOK_KEY, "t"]))
    days = F.col("days")
    is_new = F.col("book") == "new"
    cii = (
        acc("n0_n0", "y", days) + acc("n0_ovd", "cii_rate_n0_ovd", days)
        + F.when(is_new, acc("newsale", "y_new", days)).otherwise(F.lit(0.0))
        + acc("upflow", F.col("cii_rate_ovd_paid_adjust") * F.col("y"), days)
        + acc("ovd_n0", F.col("cii_rate_ovd_n0_adjust") * F.col("y"), days)
        + acc("bb", "cii_rate_ovd_bb", days)
    )
    ftp = (
        acc("n0_n0", "f", days) + acc("n0_ovd", "ftp_rate_n0_ovd", days)
        + F.when(is_new, acc("newsale", F.col("ftp_newsale_adjust") * F.col("f_new"), days)).otherwise(F.lit(0.0))
        + acc("ovd_paid", "ftp_rate_ovd_paid", days) + acc("ovd_n0", "ftp_rate_ovd_n0", days)
        + acc("bb", "ftp_rate_ovd_bb", days)
    )
    other = F.col("nii_commission_rate") * F.col("D")
    if not opening_prepayment:
        other = other + F.col("other_nii_limit") + F.col("other_nii_other")
    nii = F.col("cii") + F.col("ftp") + F.col("prepayment_fee_rate") * F.col("prepay") + other
    nfi = (F.col("prev_disbursement") / 3 + 2 * F.col("D") / 3) * F.col("nfi_to_disbursement")
    return (
        m.withColumn("cii", cii).withColumn("ftp", ftp)
        .withColumn("nii", nii).withColumn("nfi", nfi).withColumn("toi", F.col("nii") + F.col("nfi"))
    )


@stage(store=False)
def loan_provision(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    """Provision stock (good-bank array) and charge of each book per month, from good-bank balances
    and bad-bank transfers."""
    income = loan_book_income(inputs, opening_prepayment)
    gb = [IDX[b] for b in GOOD_BANK]
    months = income.select(*BOOK_KEY, "t", F.array(*[_arr_at(F.col("E"), i) for i in gb]).alias("gb"), "to_bb")
    history = (
        income.where(F.col("t") == 0).select(*BOOK_KEY, "open_1")
        .transform(by_portfolio, _opening(inputs, -2), "left", ("portfolio_id", "book"))
        .join(book_drivers(inputs).where(F.col("t") == -1)
              .select(*BOOK_KEY, F.col("enr_to_bb_historical").alias("hist_bb")).hint("merge"), BOOK_KEY, "left")
    )
    zeros = F.array_repeat(F.lit(0.0), NB)
    seeds = history.select(
        *BOOK_KEY,
        F.inline(F.array(
            F.struct(F.lit(-2).alias("t"), F.coalesce("open_2", zeros).alias("v"), F.lit(0.0).alias("to_bb")),
            F.struct(F.lit(-1).alias("t"), F.coalesce("open_1", zeros).alias("v"), z("hist_bb").alias("to_bb")),
        )),
    ).select(*BOOK_KEY, "t", F.array(*[_arr_at(F.col("v"), i) for i in gb]).alias("gb"), "to_bb")
    q = risk_rate_arrays(inputs, "loan")
    return provision_charge(months.unionByName(seeds), q, BOOK_KEY)


def loan_book_forecast(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    """Monthly forecast of each loan book: eop, adb, nii, nfi, toi, provision, disbursement."""
    return (
        loan_book_income(inputs, opening_prepayment)
        .join(loan_provision(inputs, opening_prepayment), [*BOOK_KEY, "t"], "left")
        .select(*BOOK_KEY, "t", "month", "eop", "adb", "nii", "nfi", "toi", "provision",
                F.col("D").alias("disbursement"))
    )


LOAN_METRICS = ["eop", "adb", "nii", "nfi", "toi", "provision", "disbursement"]


@stage(store=False)
def loan_forecast(inputs: Inputs, opening_prepayment: bool = False) -> DataFrame:
    """New plus old book per portfolio, scenario and month; a metric missing in either book is NULL."""
    books = loan_book_forecast(inputs, opening_prepayment)
    return books.groupBy(*KEY, "t").agg(
        F.first("month").alias("month"),
        *[F.when(F.count(m) == 2, F.sum(m)).alias(m) for m in LOAN_METRICS],
    )


def loan_opening_balance_prepayment(inputs: Inputs) -> DataFrame:
    """Earlier loan rule: prepayment on last month's B0 balance alone, the payment adjustment
    taking this month's B0 flows, the earlier principal schedule and no other-income lines."""
    return loan_forecast(inputs, opening_prepayment=True)


def loan_book_rates(inputs: Inputs) -> DataFrame:
    """New-book customer yield ``y`` and funding rate ``f`` per month, with the new-sale rates and
    repricing steps they blend."""
    return loan_book_income(inputs).where(F.col("book") == "new").select(
        *KEY, "t", "y", "f", "y_new", "f_new", "y_step", "f_step")


def loan_interest_income(inputs: Inputs) -> DataFrame:
    """Customer interest of each book per month (actual/360)."""
    return loan_book_income(inputs).select(*BOOK_KEY, "t", "cii")


def loan_funding_cost(inputs: Inputs) -> DataFrame:
    """Funds-transfer-pricing cost of each book per month (actual/360; negative rates are a cost)."""
    return loan_book_income(inputs).select(*BOOK_KEY, "t", "ftp")


def loan_income(inputs: Inputs) -> DataFrame:
    """Net interest, net fee and total operating income of each book per month."""
    return loan_book_income(inputs).select(*BOOK_KEY, "t", "cii", "ftp", "prepay", "nii", "nfi", "toi")


def loan_bad_bank_transfer(inputs: Inputs) -> DataFrame:
    """Balance leaving the good bank per book and month, with the sheet's history at t = -1."""
    hist = book_drivers(inputs).where(F.col("t") == -1).select(*BOOK_KEY, "t", F.col("enr_to_bb_historical").alias("to_bb"))
    return loan_book_income(inputs).select(*BOOK_KEY, "t", "to_bb").unionByName(hist)
