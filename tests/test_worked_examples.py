"""Worked examples of the model rules, on small made-up inputs."""

import math

import pytest

from budgetry.operators import cards, fee_products, loans, provision
from builders import drivers, inputs, portfolio


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:1]).collect()]


def test_card_stock_rolls_forward_with_attrition(spark):
    i = inputs(spark,
               portfolios=[portfolio("c1", "Credit Card", 3)],
               driver_cells=drivers("c1", "other_inputs", {
                   "total_issued_historical": {-1: 100},
                   "attrition_rate": {0: 0.1, 1: 0.1, 2: 0.1},
                   "monthly_issued": {0: 20, 1: 20, 2: 20},
                   "activation_rate": {0: 0.5, 1: 0.5, 2: 0.5},
               }))
    got = rows(cards.card_stock(i), "t", "total_issued", "total_activated")
    assert [t for t, _, _ in got] == [0, 1, 2]
    for (_, issued, active), want in zip(got, [110, 119, 127.1]):
        assert issued == pytest.approx(want)
        assert active == pytest.approx(want / 2)


def test_instalments_are_paid_evenly_over_the_window(spark):
    i = inputs(spark,
               portfolios=[portfolio("c1", "creditcard", 2)],
               driver_cells=drivers("c1", "other_inputs", {"total_issued_historical": {-1: 0}}),
               member_rates=[("c1", "base", "emi_new_historical_tenors", "k3", 0, -2, 30.0),
                             ("c1", "base", "emi_new_historical_tenors", "k3", 0, -1, 60.0)],
               tenor_terms=[("c1", "base", "k3", 3.0, 50.0)])
    # Forecast sales come from spend, which is 0 here; so sales are 30, 60 in history and 0 after.
    got = rows(cards.card_instalment_balances(i), "t", "payment", "balance")
    assert got[0][1] == pytest.approx(30.0) and got[0][2] == pytest.approx(20.0)
    assert got[1][1] == pytest.approx(20.0) and got[1][2] == pytest.approx(0.0)


def test_tenor_window_rounds_half_to_even(spark):
    i = inputs(spark,
               portfolios=[portfolio("c1", "creditcard", 1)],
               driver_cells=drivers("c1", "other_inputs", {"total_issued_historical": {-1: 0}}),
               member_rates=[("c1", "base", "emi_new_historical_tenors", "k", 0, -1, 10.0)],
               tenor_terms=[("c1", "base", "k", 2.5, 0.0)])
    got = rows(cards.card_instalment_balances(i), "t", "payment")
    assert got[0][1] == pytest.approx(5.0)


def test_annuity_principal_matches_closed_form(spark):
    i = inputs(spark,
               portfolios=[portfolio("l1", "loan", 3, "EMI")],
               driver_cells=drivers("l1", "other_inputs_new", {
                   "disbursement": {-1: 0, 0: 1200, 1: 0, 2: 0},
                   "lifetime_interest": {0: 0.12, 1: 0.12, 2: 0.12},
                   "tenor": {0: 12, 1: 12, 2: 12},
               }))
    got = dict(rows(loans.loan_annuity_principal(i), "t", "principal"))
    assert got[1] == pytest.approx(94.6185, abs=1e-4)


def test_equal_principal_resets_in_grace_months_and_null_propagates(spark):
    i = inputs(spark,
               portfolios=[portfolio("l1", "loan", 4, "eqp")],
               driver_cells=drivers("l1", "other_inputs_new", {
                   "disbursement": {-1: 0, 0: 120, 1: 120, 2: 120, 3: 120},
                   "tenor": {0: 12, 1: 12, 2: 0, 3: 12},
                   "grace_period": {0: 1, 1: 1, 2: 0, 3: 0},
               }))
    got = dict(rows(loans.loan_equal_principal(i), "t", "principal"))
    assert got[0] == 0.0 and got[1] == pytest.approx(10.0)
    assert got[2] is None and got[3] is None


def test_promo_repricing_example(spark):
    i = inputs(spark,
               portfolios=[portfolio("l1", "loan", 3, "eqp")],
               driver_cells=drivers("l1", "other_inputs_new", {"disbursement": {-1: 0, 0: 100, 1: 100, 2: 100}}),
               member_rates=[("l1", "base", s, "p1", 0, t, v) for t in range(3)
                             for s, v in [("promo_proportion", 1.0), ("cii_rate_promo", 0.06)]],
               promo_terms=[("l1", "base", "p1", 1, 0.12, 0.0, 0.0)])
    got = dict(rows(loans.loan_promo_repricing(i), "t", "y_step"))
    assert got[0] == pytest.approx(0.0) and got[1] == pytest.approx(0.06) and got[2] == pytest.approx(0.03)


def test_default_probability_and_loss_given_default(spark):
    netflow = [("l1", "base", "netflow_rate", f"B{k}", k, 0, 0.5) for k in range(14)]
    recovery = [("l1", "base", "recovery_rate", s, j, 0, v) for j, (s, v) in enumerate([("s1", 0.2), ("s2", 0.5)])]
    i = inputs(spark, portfolios=[portfolio("l1", "loan", 1, "eqp")], member_rates=netflow + recovery)
    pd_ = {m: v for m, v in rows(provision.default_probability(i), "member", "pd")}
    assert pd_["B3"] == pytest.approx(1 / 1024) and pd_["B6"] == pytest.approx(1 / 128)
    assert "B13" not in pd_
    lgd = rows(provision.loss_given_default(i), "t", "lgd")
    assert lgd == [(0, pytest.approx(0.4))]


def test_investment_blanks_propagate(spark):
    cells = drivers("v1", "to_nii", {"sales": {-1: 30, 0: 60}, "rate": {0: 0.36}, "maturity": {0: 100}})
    cells += [("v1", "base", "to_nfi", "sales", 0, None, None)]
    i = inputs(spark, portfolios=[portfolio("v1", "investment", 1)], driver_cells=cells)
    (row,) = fee_products.investment_forecast(i).collect()
    assert row["nii"] == pytest.approx((10 + 40) * 0.36 * 100 / 360)
    assert row["nfi"] is None and row["toi"] is None


def test_fold_keeps_null_state(spark):
    i = inputs(spark,
               portfolios=[portfolio("c1", "creditcard", 2)],
               driver_cells=drivers("c1", "other_inputs", {"total_issued_historical": {-1: 10}})
               + [("c1", "base", "other_inputs", "attrition_rate", 0, float("nan"), None)])
    got = rows(cards.card_stock(i), "t", "total_issued")
    assert math.isnan(got[0][1])
