"""Properties of the consolidated budget, the stored results and the streaming jobs (smallest tables)."""

import os

import pytest
from pyspark.sql import functions as F

from budgetry.operators import consolidate, tree
from budgetry.sources import validation
from budgetry.sources.portfolios import valid_portfolios
from budgetry.sources.tables import Inputs, read_table
from budgetry.streaming import requests


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return Inputs.read(spark, sf0001)


@pytest.fixture(scope="module")
def forecast(small):
    return consolidate.forecast_portfolios(small)


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_every_valid_portfolio_with_a_model_gets_a_forecast(small, forecast):
    have = {r[0] for r in forecast.select("portfolio_id").distinct().collect()}
    valid = {r[0] for r in valid_portfolios(small.portfolios).select("portfolio_id").collect()}
    assert have <= valid and len(have) > 0.8 * len(valid)


def test_levels_add_up_to_the_total(forecast):
    t = consolidate.rollup_product_tree(forecast.where(F.col("scenario") == "base"))
    by_level = t.groupBy("level", "month").agg(F.sum(F.coalesce("toi", F.lit(0.0))).alias("toi"))
    rows = {(r["level"], r["month"]): r["toi"] for r in by_level.collect()}
    months = {m for _, m in rows}
    for m in months:
        total = rows[("total", m)]
        for level in ["class", "product", "subproduct"]:
            assert rows[(level, m)] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_a_portfolio_forecast_does_not_depend_on_other_portfolios(small, forecast):
    some = forecast.select("portfolio_id").distinct().orderBy("portfolio_id").limit(4)
    alone = consolidate.forecast_portfolios(small.only(some))
    cols = ["portfolio_id", "scenario", "t", "eop", "nii", "toi", "provision"]
    together = forecast.join(some, "portfolio_id", "left_semi")
    a, b = _sorted(alone, cols), _sorted(together, cols)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:3] == rb[:3]
        for va, vb in zip(ra[3:], rb[3:]):
            assert (va is None and vb is None) or va == pytest.approx(vb, rel=1e-9, abs=1e-9)


def test_validation_stores_accepted_and_rejected_rows(spark, small, tmp_path):
    validation.store_validated(small, str(tmp_path / "out"))
    stored = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert stored("quarantine").count() == validation.rejected_records(small).count() > 0
    assert stored("portfolios").count() == valid_portfolios(small.portfolios).count()
    assert stored("driver_cells").schema == small.driver_cells.schema and stored("driver_cells").count() > 0


def test_request_stream_matches_batch_resolution(spark, sf0001, tmp_path):
    pf = read_table(spark, sf0001, "portfolios")
    got = requests.streaming_request_resolution(spark, sf0001, pf, str(tmp_path / "a"), str(tmp_path / "ck"))
    want = tree.select_nodes(read_table(spark, sf0001, "report_requests"), pf)
    cols = ["request_id", "level", "node"]
    assert _sorted(got, cols) == _sorted(want, cols)


def test_request_stream_without_requests_has_no_answers(spark, sf0001, tmp_path):
    folder = str(tmp_path / "in")
    read_table(spark, sf0001, "report_requests").limit(0).write.parquet(f"{folder}/report_requests.parquet")
    pf = read_table(spark, sf0001, "portfolios")
    got = requests.streaming_request_resolution(spark, folder, pf, str(tmp_path / "a"), str(tmp_path / "ck"))
    assert got.columns == ["request_id", "level", "node"] and got.count() == 0
