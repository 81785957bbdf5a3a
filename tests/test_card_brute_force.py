"""The whole card forecast of one made-up portfolio against a plain loop over its months."""

import calendar
import random

import pytest

from budgetry.functions import CARD_BUCKETS
from budgetry.operators import cards
from builders import drivers, inputs, portfolio

MONTHS = 4
TENORS = {"short": (2, 30.0), "long": (3, 12.0)}  # months and balance before the forecast


def made_up():
    rng = random.Random(4)
    d = {name: {t: round(rng.uniform(0.01, 0.9), 3) for t in range(-1, MONTHS)} for name in cards.CARD_DRIVERS}
    d |= {"total_issued_historical": {-1: 1000.0}, "monthly_issued": {t: 40.0 + t for t in range(MONTHS)},
          "billing_day": {t: 10.0 for t in range(MONTHS)}}
    share = {(k, t): round(rng.uniform(0.2, 0.6), 3) for k in TENORS for t in range(MONTHS)}
    sold = {(k, t): round(rng.uniform(5, 20), 2) for k in TENORS for t in range(-3, 0)}
    netflow = {(b, t): round(rng.uniform(0.1, 0.9), 3) for b in CARD_BUCKETS for t in range(-1, MONTHS)}
    chance = {(b, t): round(rng.uniform(0.5, 0.99), 3) for b in CARD_BUCKETS[:13] for t in range(-2, MONTHS)}
    recovered = {(s, t): round(rng.uniform(0.1, 0.4), 3) for s in "ab" for t in range(-2, MONTHS)}
    opening = {b: round(rng.uniform(5, 90), 2) for b in CARD_BUCKETS}
    return d, share, sold, netflow, chance, recovered, opening


def expected():
    d, share, sold, netflow, chance, recovered, opening = made_up()
    E = {-2: dict.fromkeys(CARD_BUCKETS, 0.0), -1: opening}
    issued, balance, new, out = 1000.0, {k: b for k, (_, b) in TENORS.items()}, dict(sold), []

    def loss(bucket, t):
        if t < -1:
            return 0.0
        share_lost = 1.0
        for b in CARD_BUCKETS[CARD_BUCKETS.index(bucket):13]:
            share_lost *= chance[b, t]
        return share_lost * (1 - recovered["a", t]) * (1 - recovered["b", t])

    for t in range(MONTHS):
        x = {name: values.get(t, 0.0) for name, values in d.items()}
        days = calendar.monthrange(2025, 1 + t)[1]
        mix = lambda a, b: (a * x["billing_day"] + b * (days - x["billing_day"])) / days
        acc = lambda amount, rate: amount * rate / 360 * days
        issued = issued * (1 - x["attrition_rate"]) + x["monthly_issued"]
        active = issued * x["activation_rate"]
        retail, online, cash = (active * x[f"{c}_spend_per_activated"] for c in ("retail", "onl", "cash"))
        spend = retail + online + cash
        for k, (n, _) in TENORS.items():
            new[k, t] = x["emi_to_spending_pc"] * spend * share[k, t]
            balance[k] += new[k, t] - sum(new[k, s] for s in range(t - n + 1, t + 1)) / n
        plans, last = sum(balance.values()), E[t - 1]
        E[t] = {"B0": (last["B0"] + spend * (1 - x["emi_to_spending_pc"])) * x["revolving_rate"] + plans}
        for a, b in zip(CARD_BUCKETS, CARD_BUCKETS[1:]):
            E[t][b] = last[a] * netflow[a, t]
        good = lambda e: sum(e[b] for b in CARD_BUCKETS[:4])
        overdue = lambda k: sum(E[t][b] for b in CARD_BUCKETS[1:k + 1])
        adb = mix(good(last), good(E[t]))
        interest = acc(adb + mix(overdue(12), overdue(13)) / 2 + cash, x["cii_rate"]) * x["revolving_rate"]
        nii = interest + plans * x["emi_rate"] - acc(adb, x["ftp_rate"])
        ic = (retail + online) * x["interchange_rate"]
        fees = [ic, x["annual_fee_rate"] * (active * x["annual_renew_pc"] + x["monthly_issued"] * x["activation_rate"])
                * (1 - x["annual_fee_waiver_for_new"]), x["late_payment_charge_rate"] * overdue(3),
                x["fx_fee_rate"] * spend * x["oversea_spending_pc"], x["cash_advance_rate"] * cash,
                ic * x["installment_to_gross"] / x["interchange_to_gross"], ic * x["misc_to_gross"] / x["interchange_to_gross"]]
        costs = [ic * x["mcbs_to_interchange"], x["mc_guarantee_rate"] * issued, x["sms_banking_rate"] * active,
                 x["customer_reward_rate"] * spend]
        nfi = sum(fees) - sum(costs)
        stock = lambda s: sum(E[s][b] * loss(b, s) for b in CARD_BUCKETS[:4])
        provision = stock(t - 1) - (stock(t - 2) if t else 0.0) + last["B4"] * loss("B4", t - 1)
        out.append((good(E[t]), adb, nii, nfi, nii + nfi, provision, issued, active, spend, x["monthly_issued"]))
    return out


def test_card_forecast(spark):
    d, share, sold, netflow, chance, recovered, opening = made_up()
    member = lambda sheet, values, order: [("c", "base", sheet, m, order.index(m), t, v) for (m, t), v in values.items()]
    given = inputs(
        spark, portfolios=[portfolio("c", "creditcard", MONTHS)], driver_cells=drivers("c", "other_inputs", d),
        member_rates=[*member("emi_by_tenor", share, list(TENORS)), *member("emi_new_historical_tenors", sold, list(TENORS)),
                      *member("netflow_rate_enr", netflow, CARD_BUCKETS), *member("netflow_rate_provision", chance, CARD_BUCKETS),
                      *member("recovery_rate", recovered, ["a", "b"])],
        opening_balances=[("c", None, b, i, -1, opening[b]) for i, b in enumerate(CARD_BUCKETS)],
        tenor_terms=[("c", "base", k, float(n), b) for k, (n, b) in TENORS.items()])
    found = cards.card_forecast(given).orderBy("t").select(*cards.CARD_METRICS).collect()
    for row, plain in zip(found, expected(), strict=True):
        assert tuple(row) == pytest.approx(plain, rel=1e-9)
