"""Cleaning of the long assumption tables: copies count once, and rows are dealt out before they are grouped."""

import re

import pytest
from builders import inputs, portfolio

from budgetry.operators.provision import default_probability
from budgetry.sources.cells import clean_driver_cells, member_values


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    cells = [("a", "base", "other_inputs", "tenor", 0, 2.0, None), ("a", "base", "other_inputs", "tenor", 1, None, None)]
    rates = [("a", s, "netflow_rate", m, i, t, v)
             for s in ("base", "stress") for i, (m, v) in enumerate([("B0", 0.5), ("B1", None), ("B2", 0.25)]) for t in (0, 1)]
    return inputs(spark, portfolios=[portfolio("a", "loan")], driver_cells=cells + cells[:1], member_rates=rates + rates[:5])


def test_copies_count_once_and_no_row_is_grouped_before_the_shuffle(tables):
    cleaned = clean_driver_cells(tables.driver_cells, tables.portfolios)
    members = member_values(tables.member_rates, tables.portfolios, "netflow_rate")
    for df in (cleaned, members):
        above, below = _plan(df).split("Exchange hashpartitioning", 1)
        assert "Aggregate" in above and "Aggregate" not in below
    assert sorted((r["t"], r["value"]) for r in cleaned.collect()) == [(0, 2.0), (1, 0.0)]
    assert sorted((r["scenario"], r["ord"], r["t"], r["value"]) for r in members.collect()) == [
        (s, i, t, v) for s in ("base", "stress") for i, v in enumerate([0.5, 0.0, 0.25]) for t in (0, 1)]


def test_default_probability_shuffles_each_rate_once(tables):
    dealt = re.findall(r"Exchange hashpartitioning\(portfolio_id#\d+, scenario", _plan(default_probability(tables)))
    assert len(dealt) == 2  # one for each netflow sheet
