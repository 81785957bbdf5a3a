"""Checks of migration matrices, and report selections that name a node more than once."""

import datetime as dt
from types import SimpleNamespace

from budgetry.operators.migration import migration_rate_checks
from budgetry.operators.tree import select_nodes
from budgetry.sources.tables import SCHEMAS


def _portfolios(spark):
    rows = [(f"p{i}", f"p{i}.xlsx", cls, product, "Sub", 1, 2025, 12, None, dt.datetime(2024, 12, 1))
            for i, (cls, product) in enumerate([("loan", "Home"), ("overdraft", "Show Me Everything")])]
    return spark.createDataFrame(rows, SCHEMAS["portfolios"])


def test_unknown_buckets_count_as_pairs_and_one_row_per_source_bucket_is_shuffled(spark):
    buckets = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other", "new_sale"]
    rates = [("p0", "base", "B0", b, 0, None if b == "B2" else 0.0 if b == "B0" else 0.125) for b in buckets]
    rates += rates[:3]                                                                   # exact copies
    rates += [("p1", "base", "B9", b, 0, -0.25) for b in ("B9", "B0", "B8", None)]       # names no sheet should have
    flow_rates = spark.createDataFrame(rates, SCHEMAS["flow_rates"])
    checks = migration_rate_checks(SimpleNamespace(portfolios=_portfolios(spark), flow_rates=flow_rates))
    got = {r["portfolio_id"]: tuple(r)[4:] for r in checks.collect()}
    assert got == {"p0": (8, 0.75, 0.0, "ok"), "p1": (4, 0.5, 0.25, "check")}
    first = checks._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[-1]
    assert "to_bucket" not in first.split("]")[0]  # the first grouping already puts a source bucket's rates together


def test_selections_give_each_node_once(spark):
    when = dt.datetime(2025, 1, 1)
    asked = [(1, "show me everything, loan, all, all products"), (2, "home, home, All"), (3, "all"), (4, "")]
    requests = spark.createDataFrame([(i, when, 2025, s) for i, s in asked], SCHEMAS["report_requests"])
    selected = select_nodes(requests, _portfolios(spark))
    # The many rows of requests for everything are not collected again to find copies.
    assert selected._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
    got = sorted(map(tuple, selected.collect()))
    nodes = [("class", "loan"), ("class", "overdraft"), ("product", "home"), ("product", "showmeeverything"),
             ("subproduct", "home_sub"), ("subproduct", "showmeeverything_sub"), ("total", "all")]
    assert got == [(1, *n) for n in nodes] + [(2, "product", "home"), (3, "total", "all")]
