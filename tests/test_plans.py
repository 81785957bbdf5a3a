"""Plan checks: no Python evaluation and no window without a partition key in any model stage."""

import re

import pytest

from budgetry.operators import cards, consolidate, loans, overdrafts, provision
from budgetry.sources import tables, validation
from budgetry.sources.portfolios import by_portfolio
from budgetry.sources.tables import Inputs


def test_model_stages_stay_on_the_jvm_and_partition_their_windows(spark, sf0001, monkeypatch):
    plans = []
    original = tables.materialize

    def recording(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df)

    monkeypatch.setattr(tables, "materialize", recording)
    consolidate.consolidated_budget(Inputs.read(spark, sf0001), 2025).collect()
    assert 0 < len(plans) <= 6
    windows = 0
    for plan in plans:
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        windows += len(re.findall(r"Window \[", plan))
        # A window without partition keys needs all rows in one partition.
        assert not re.search(r"Window \[.*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan), plan
    assert windows > 0


@pytest.mark.parametrize("fold", [loans.loan_bucket_fold, overdrafts.overdraft_fold,
                                  cards.card_ladder], ids=["loans", "overdrafts", "cards"])
def test_balance_folds_spread_the_scenarios_of_one_portfolio(spark, sf0001, monkeypatch, fold):
    """Without broadcasts, the months that a fold collects are dealt by portfolio and scenario, never by portfolio."""
    monkeypatch.setattr(tables, "materialize", lambda df: df)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fold(Inputs.read(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Broadcast" not in plan
    below_fold = plan[plan.index("collect_list"):]
    dealt = re.search(r"Exchange hashpartitioning\(([^)]*)\)", below_fold).group(1)
    assert re.match(r"portfolio_id#\d+, scenario#\d+", dealt), dealt


def test_facts_of_a_portfolio_are_sent_once_however_many_scenarios_it_has(spark):
    rows = spark.createDataFrame([("a", "base", 1), ("a", "stress", 2), ("b", None, 3), ("c", "base", 4)],
                                 "portfolio_id string, scenario string, t int")
    facts = spark.createDataFrame([("a", 10), ("b", 20)], "portfolio_id string, num_months int")
    joined = by_portfolio(rows, facts)
    assert sorted(map(tuple, joined.select("t", "num_months").collect())) == [(1, 10), (2, 10), (3, 20)]
    assert "Generate" not in joined._jdf.queryExecution().executedPlan().toString()


def test_stored_months_are_not_broadcast(spark, sf0001):
    """Months of every card portfolio are joined by shuffles, however small Spark takes them for."""
    plan = cards.card_instalment_sales(Inputs.read(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [portfolio_id#" in plan  # small facts of a portfolio still are
    assert not re.search(r"BroadcastHashJoin \[portfolio_id#\d+, scenario#\d+, t#\d+\]", plan)


def test_accepted_portfolios_are_broadcast_to_tables_of_cells_only(spark, sf0001):
    inputs = Inputs.read(spark, sf0001)
    accepted = validation.accepted_inputs(inputs)
    frames = {name: getattr(accepted, name) for name in Inputs.__dataclass_fields__}
    frames["rejected"] = validation.rejected_records(inputs)
    sent = {name for name, df in frames.items() if "Broadcast" in df._jdf.queryExecution().executedPlan().toString()}
    assert sent == {"driver_cells", "flow_rates", "member_rates"}


def test_terms_and_history_by_scenario_are_not_broadcast(spark, sf0001):
    """Promotion terms and stored history have rows for every scenario of every loan portfolio."""
    inputs = Inputs.read(spark, sf0001)
    for query in [loans.loan_promo_sales, loans.loan_new_sale_rates, loans.loan_promo_repricing, loans.loan_provision]:
        plan = query(inputs)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"BroadcastHashJoin \[portfolio_id#\d+, scenario#\d+(, (promo|book)#\d+)?\]", plan), query


def test_default_probability_reads_only_the_sheets_of_its_classes(spark, sf0001):
    def sheets(*classes):
        plan = provision.default_probability(Inputs.read(spark, sf0001), classes)._jdf.queryExecution().executedPlan()
        return set(re.findall(r"netflow_rate\w*", plan.toString()))

    assert sheets("loan") == {"netflow_rate"}
    assert sheets("creditcard") == {"netflow_rate_provision"}
    assert sheets("loan", "creditcard") == {"netflow_rate", "netflow_rate_provision"}
