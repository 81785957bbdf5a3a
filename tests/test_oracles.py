"""Every query that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from budgetry.oracles import ORACLE_SQL
from budgetry.plans import jobs
from oracle_compare import assert_same, duckdb_result


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(sf001, ORACLE_SQL[name])
    assert_same(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name):
    expected = duckdb_result(odd, ORACLE_SQL[name])
    assert_same(getattr(jobs, name)(spark, odd), expected)
