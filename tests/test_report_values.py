"""Provision charges and report figures worked out by hand (all rows are made up for the tests)."""

import datetime as dt

import pytest

from budgetry.operators import consolidate
from budgetry.operators.consolidate import METRICS
from budgetry.operators.provision import provision_charge

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))


def metric_rows(spark, keys, rows):
    """Rows of key values followed by a dict of metrics; metrics not named are NULL."""
    schema = keys + ", " + ", ".join(f"{m} double" for m in METRICS)
    return spark.createDataFrame([(*r[:-1], *[r[-1].get(m) for m in METRICS]) for r in rows], schema)


def tree(spark):
    return metric_rows(spark, "scenario string, level string, node string, month date", [
        ("base", "class", "card", JAN, {"nii": 3.0, "adb": 600.0, "toi": 10.0, "provision": 4.0, "eop": 500.0,
                                        "total_spend": 80.0, "total_activated": 40.0, "total_issued": 50.0}),
        ("base", "class", "card", FEB, {"nii": 5.0, "adb": 0.0, "toi": 30.0, "provision": 6.0, "eop": 700.0,
                                        "total_spend": 90.0, "total_activated": 30.0, "total_issued": 60.0}),
        ("low", "class", "card", JAN, {"nii": 1.0, "adb": 100.0, "toi": 0.0, "eop": 90.0}),
        ("low", "class", "card", MAR, {"toi": 2.0}),
    ])


def test_provision_charges_start_from_the_opening_stock(spark):
    # Good bank of two buckets; rates 0.1 and 0.5, and 0.8 on what went to the bad bank.
    balances = spark.createDataFrame(
        [("p", -2, [100.0, 10.0], 0.0), ("p", -1, [200.0, 20.0], 5.0), ("p", 0, [300.0, 10.0], 2.0),
         ("p", 1, [0.0, 0.0], 0.0)], "portfolio_id string, t int, gb array<double>, to_bb double"
    ).selectExpr("portfolio_id", "'base' AS scenario", "t", "gb", "to_bb")
    rates = spark.createDataFrame(
        [("p", "base", t, [0.1, 0.5], 0.8) for t in (-2, -1, 0, 1)],
        "portfolio_id string, scenario string, t int, q_gb array<double>, q_bb double")
    got = {r["t"]: r for r in provision_charge(balances, rates, ["portfolio_id", "scenario"]).collect()}
    # Month 0: stock 200 x 0.1 and 20 x 0.5; change (20 - 10) + (10 - 5); bad bank 5 x 0.8.
    assert got[0]["stock"] == pytest.approx([20.0, 10.0]) and got[0]["provision"] == pytest.approx(19.0)
    # Month 1: stock 30 and 5; change 10 - 5; bad bank 2 x 0.8.
    assert got[1]["stock"] == pytest.approx([30.0, 5.0]) and got[1]["provision"] == pytest.approx(6.6)
    assert set(got) == {0, 1}


def test_ratios(spark):
    rows = {(r["scenario"], r["month"]): r for r in consolidate.add_ratios(tree(spark)).collect()}
    jan = rows["base", JAN]
    assert jan["nii_to_adb"] == pytest.approx(6.0) and jan["provision_to_adb"] == pytest.approx(8.0)
    assert jan["provision_to_toi"] == pytest.approx(40.0) and jan["net_toi_to_adb"] == pytest.approx(1.0)
    assert jan["spend_per_card"] == pytest.approx(2000.0) and jan["activation_rate"] == pytest.approx(0.8)
    assert rows["base", FEB]["nii_to_adb"] is None and rows["low", JAN]["provision_to_toi"] is None
    monthly = {(r["scenario"], r["month"]): r for r in consolidate.add_monthly_ratios(tree(spark)).collect()}
    assert monthly["base", JAN]["nim_actual"] == pytest.approx(0.005)
    assert monthly["base", JAN]["provision_to_toi_actual"] == pytest.approx(0.4)
    assert monthly["low", JAN]["nim_actual"] is None


def test_period_summary_and_closing_values(spark):
    with_ratios = consolidate.add_ratios(tree(spark))
    base = {r["scenario"]: r for r in consolidate.period_summary(with_ratios, ["scenario"]).collect()}["base"]
    assert (base["first_month"], base["last_month"]) == (JAN, FEB)
    assert (base["total_toi"], base["mean_toi"], base["total_provision"]) == (40.0, 20.0, 10.0)
    assert base["provision_to_toi"] == pytest.approx(25.0) and base["mean_spend_per_card"] == pytest.approx(2500.0)
    assert (base["closing_eop"], base["closing_total_issued"]) == (700.0, 60.0)
    closing = {r["scenario"]: r for r in consolidate.closing_tree_values(tree(spark)).collect()}
    assert (closing["base"]["month"], closing["base"]["eop"], closing["base"]["adb"]) == (FEB, 700.0, 0.0)
    assert closing["low"]["month"] == MAR and closing["low"]["eop"] is None


def test_scenarios_against_base_and_stress_percentiles(spark):
    forecast = metric_rows(spark, "portfolio_id string, scenario string, t int, month date", [
        ("p", "base", 0, JAN, {"toi": 10.0, "eop": 100.0}), ("p", "base", 1, FEB, {"toi": 20.0}),
        ("p", "downside", 0, JAN, {"toi": 7.0, "eop": 90.0}), ("p", "downside", 1, FEB, {"toi": 26.0}),
        *[("p", f"stress_{k}", 0, JAN, {"toi": float(k), "provision": -float(k)}) for k in range(1, 101)],
        ("q", "downside", 0, JAN, {"toi": 1.0}),
    ])
    changes = {(r["portfolio_id"], r["scenario"], r["t"]): r for r in consolidate.scenario_comparison(forecast).collect()}
    assert len(changes) == 102 and ("q", "downside", 0) not in changes
    assert (changes["p", "downside", 0]["toi_change"], changes["p", "downside", 0]["eop_change"]) == (-3.0, -10.0)
    assert changes["p", "downside", 1]["toi_change"] == 6.0 and changes["p", "downside", 1]["eop_change"] is None
    (row,) = consolidate.stress_toi_percentiles(forecast).collect()
    assert (row["scenarios"], row["toi_p5"], row["toi_p50"], row["toi_p95"]) == (100, 5.0, 50.0, 95.0)
    assert (row["provision_p5"], row["provision_p50"], row["provision_p95"]) == (-96.0, -51.0, -6.0)
