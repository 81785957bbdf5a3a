"""Balance walk, pooled rates and vintages of two small loans, worked out by hand, and shocks to them."""

import datetime as dt

import pytest

from budgetry.operators import movements
from builders import drivers, inputs, portfolio


def flows(pid, rates, months, scenario="base"):
    return [(pid, scenario, a, b, t, r) for (a, b), r in rates.items() for t in range(months)]


@pytest.fixture(scope="module")
def loans(spark):
    """Two made-up bullet loans of one product over two months; the second one also has a scenario with more lending."""
    cells = drivers("x", "other_inputs_new", {
        "disbursement": {0: 20, 1: 0}, "tenor": {0: 10, 1: 10}, "system_payment_forecast": {0: 5, 1: 5},
        "early_termination_rate": {0: 0.1, 1: 0.1}})
    for scenario, lent in (("base", 0), ("more", 50)):
        cells += drivers("y", "other_inputs_new", {"disbursement": {0: lent, 1: 0}, "tenor": {0: 10, 1: 10}}, scenario)
        for pid in ("x", "y"):
            cells += drivers(pid, "other_inputs_old", {"tenor": {0: 10, 1: 10}}, scenario) if pid == "y" or scenario == "base" else []
    migration = {("B0", "B1A"): 0.1, ("B1A", "B4+"): 0.2, ("new_sale", "B1A"): 0.1}
    return inputs(
        spark, portfolios=[portfolio(p, "loan", 2, start=(2025, 11)) for p in ("x", "y")], driver_cells=cells,
        flow_rates=flows("x", migration, 2) + flows("y", {("B0", "B1A"): 0.2}, 2) + flows("y", {("B0", "B1A"): 0.2}, 2, "more"),
        member_rates=[("x", "base", "paid_off_rate", "B1A", 1, t, -0.3) for t in (0, 1)],
        opening_balances=[("x", "new", "B0", 0, -1, 100.0), ("x", "new", "B1A", 1, -1, 10.0), ("y", "new", "B0", 0, -1, 300.0)])


def test_balance_walk(loans):
    only_x = loans.only(loans.portfolios.where("portfolio_id = 'x'"))
    walk = movements.loan_balance_walk(only_x).where("level = 'total'").orderBy("month").collect()
    assert tuple(walk[0])[3:] == pytest.approx((dt.date(2025, 11, 1), 110, 20, 5, 9.5, 3, 2, 0, 110.5))
    for r in walk:
        assert r.closing == pytest.approx(
            r.opening + r.new_sales - r.scheduled_paid - r.prepaid - r.overdue_paid - r.moved_out + r.moved_in)
    assert walk[1].opening == pytest.approx(110.5)


def test_pooled_rates_are_weighted_by_balance(loans):
    pooled = movements.pooled_migration_matrix(loans).where(
        "level = 'product' AND scenario = 'base' AND month = '2025-11-01' AND from_bucket = 'B0'")
    rows = {r.to_bucket: (r.balance, r.flow, r.rate) for r in pooled.collect()}
    assert len(rows) == 8 and rows["B1A"] == pytest.approx((400, 70, 0.175)) and rows["B3"] == (400, 0, 0)


def test_vintages_age_by_migration_alone(loans):
    only_x = loans.only(loans.portfolios.where("portfolio_id = 'x'"))
    curves = movements.vintage_default_curves(only_x).where("level = 'class'")
    rows = {(r.vintage.month, r.age): (r.lent, r.overdue, r.defaulted, r.default_share) for r in curves.collect()}
    assert rows[11, 0] == pytest.approx((20, 2, 0, 0))
    assert rows[11, 1] == pytest.approx((20, 3.4, 0.4, 0.02))
    assert rows[12, 0] == (0, 0, 0, None) and len(rows) == 3


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.where("level = 'total'").collect()}
