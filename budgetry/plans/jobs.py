"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from budgetry.operators import (
    cards, consolidate, credit, deposits, fee_products, loans, migration, movements, overdrafts, provision, timeline, tree,
    what_if,
)
from budgetry.session import work_dir
from budgetry.sources import cells, portfolios, rounds, sinks, validation
from budgetry.sources.tables import Inputs, read_table
from budgetry.streaming import requests, submissions

# Calendar year the budget reports by default.
BUDGET_YEAR = 2025


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs.read(spark, folder)


def job(operator: Callable[[Inputs], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies an operator to a folder's input tables."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return operator(_inputs(spark, folder))

    run.__doc__ = operator.__doc__
    return run


# ---------------------------------------------------------------- catalog, calendar, cleaning

def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.month_spine(portfolios.valid_portfolios(read_table(spark, folder, "portfolios")))


def portfolio_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return portfolios.portfolio_catalog(read_table(spark, folder, "portfolios"))


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected records; they and the accepted inputs are stored below a new run folder."""
    run = _run_dir(spark, "validated")
    validation.store_validated(_inputs(spark, folder), run)
    return spark.read.parquet(f"{run}/quarantine")


driver_month_coverage = job(validation.driver_month_coverage)


def clean_driver_cells(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return cells.clean_driver_cells(
        i.driver_cells, portfolios.valid_portfolios(i.portfolios))


def opening_balance_seeds(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    pf = portfolios.of_class(i.portfolios, "loan", "overdraft", "creditcard")
    return cells.opening_balance_seeds(i.opening_balances, pf).select(
        "portfolio_id", "book", "bucket", "t", "ord", "balance")


good_bank_opening_balance = job(migration.good_bank_opening_balance)


def product_tree_listing(spark: SparkSession, folder: str) -> DataFrame:
    return tree.product_tree_listing(read_table(spark, folder, "portfolios"))


def select_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return tree.select_nodes(read_table(spark, folder, "report_requests"), read_table(spark, folder, "portfolios"))


# ---------------------------------------------------------------- deposits, investments, insurance

deposit_driver_table = job(deposits.deposit_driver_table)
deposit_balance_by_type = job(deposits.deposit_balance_by_type)
deposit_balances = job(deposits.deposit_balances)
deposit_net_interest = job(deposits.deposit_net_interest)
deposit_fees = job(deposits.deposit_fees)
deposit_forecast = job(deposits.deposit_forecast)
deposit_eop_change = job(deposits.deposit_eop_change)
closing_deposit_balance = job(deposits.closing_deposit_balance)


def investment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fee_products.investment_forecast(_inputs(spark, folder)).drop("month")


def insurance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fee_products.insurance_forecast(_inputs(spark, folder)).drop("month")


# ---------------------------------------------------------------- migration and provision

transition_rates = job(migration.transition_rates)
first_month_flows = job(migration.first_month_flows)
bucket_flow_totals = job(migration.bucket_flow_totals)
migration_rate_checks = job(migration.migration_rate_checks)
trailing_netflow_mean = job(provision.trailing_netflow_mean)
default_probability = job(provision.default_probability)
loss_given_default = job(provision.loss_given_default)
provision_rates = job(provision.provision_rates)
risk_bucket_provision_rates = job(provision.risk_bucket_provision_rates)


# ---------------------------------------------------------------- loans

cumulative_disbursement = job(loans.cumulative_disbursement)
loan_new_sales = job(loans.loan_new_sales)
loan_equal_principal = job(loans.loan_equal_principal)
loan_annuity_principal = job(loans.loan_annuity_principal)
loan_bullet_principal = job(loans.loan_bullet_principal)
loan_periodic_rate_annuity = job(loans.loan_periodic_rate_annuity)
loan_promo_sales = job(loans.loan_promo_sales)
loan_new_sale_rates = job(loans.loan_new_sale_rates)
loan_promo_repricing = job(loans.loan_promo_repricing)
loan_bucket_balances = job(loans.loan_bucket_balances)
loan_balance_movements = job(loans.loan_balance_movements)
loan_average_balance = job(loans.loan_average_balance)
loan_book_forecast = job(loans.loan_book_forecast)
loan_forecast = job(loans.loan_forecast)
loan_opening_balance_prepayment = job(loans.loan_opening_balance_prepayment)


# ---------------------------------------------------------------- overdrafts

overdraft_new_sales = job(overdrafts.overdraft_new_sales)
overdraft_netted_new_sales = job(overdrafts.overdraft_netted_new_sales)
overdraft_bucket_balances = job(overdrafts.overdraft_bucket_balances)
overdraft_income = job(overdrafts.overdraft_income)
overdraft_forecast = job(overdrafts.overdraft_forecast)


# ---------------------------------------------------------------- cards

card_stock = job(cards.card_stock)
card_spend = job(cards.card_spend)
card_instalment_sales = job(cards.card_instalment_sales)
card_instalment_balances = job(cards.card_instalment_balances)
card_fees_from_mix = job(cards.card_fees_from_mix)
card_forecast = job(cards.card_forecast)
card_revolving_only = job(cards.card_revolving_only)


# ---------------------------------------------------------------- consolidation and reports

forecast_portfolios = job(consolidate.forecast_portfolios)


def union_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.union_forecasts(consolidate.class_forecasts(_inputs(spark, folder)))


def sum_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts summed by scenario, class and calendar month."""
    return consolidate.sum_forecasts(forecast_portfolios(spark, folder), ["scenario", "product_class"])


def rollup_product_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every scenario's tree sums for all months."""
    return consolidate.rollup_product_tree(forecast_portfolios(spark, folder), ["scenario"])


def add_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.add_ratios(consolidate.rollup_product_tree(forecast_portfolios(spark, folder), ["scenario"]))


def add_monthly_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.add_monthly_ratios(consolidate.rollup_product_tree(forecast_portfolios(spark, folder), ["scenario"]))


def consolidated_budget(spark: SparkSession, folder: str, year: int | None = BUDGET_YEAR) -> DataFrame:
    return consolidate.consolidated_budget(_inputs(spark, folder), year)


def period_summary(spark: SparkSession, folder: str, year: int | None = BUDGET_YEAR) -> DataFrame:
    return consolidate.period_summary(consolidate.consolidated_budget(_inputs(spark, folder), year), ["scenario"])


def closing_tree_values(spark: SparkSession, folder: str, year: int | None = BUDGET_YEAR) -> DataFrame:
    return consolidate.closing_tree_values(consolidate.consolidated_budget(_inputs(spark, folder), year))


def answer_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    return consolidate.answer_report_requests(_inputs(spark, folder), read_table(spark, folder, "report_requests"))


scenario_comparison = job(lambda inputs: consolidate.scenario_comparison(consolidate.forecast_portfolios(inputs)))
stress_toi_percentiles = job(lambda inputs: consolidate.stress_toi_percentiles(consolidate.forecast_portfolios(inputs)))


def assumption_sensitivity(spark: SparkSession, folder: str, year: int = BUDGET_YEAR) -> DataFrame:
    """How balances, income and provision respond to a tenth more lending, migration or recovery."""
    return what_if.assumption_sensitivity(_inputs(spark, folder), year)


def scenario_attribution(spark: SparkSession, folder: str, year: int = BUDGET_YEAR) -> DataFrame:
    """Which group of assumptions makes each scenario's budget differ from base."""
    return what_if.scenario_attribution(_inputs(spark, folder), year)


loan_balance_walk = job(movements.loan_balance_walk)
pooled_migration_matrix = job(movements.pooled_migration_matrix)
vintage_default_curves = job(movements.vintage_default_curves)


# ---------------------------------------------------------------- stored results and streams

def _run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a storing job, below the shared work folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_budget_tree(spark: SparkSession, folder: str, year: int | None = BUDGET_YEAR) -> DataFrame:
    path = _run_dir(spark, "budget_tree")
    sinks.write_budget_tree(consolidate.consolidated_budget(_inputs(spark, folder), year), path)
    return spark.read.parquet(path).drop("table")


def budget_by_submission_round(spark: SparkSession, folder: str, store: str | None = None,
                               year: int = BUDGET_YEAR) -> DataFrame:
    """How the consolidated budget stood after each year of submissions; later runs on a store only add what is new."""
    return rounds.budget_by_submission_round(
        spark, _inputs(spark, folder), store or _run_dir(spark, "budget_rounds"), year)


def rebudget_changed_portfolios(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    return sinks.rebudget_changed_portfolios(spark, _inputs(spark, folder), store or _run_dir(spark, "budget_store"))


def ingest_submissions_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "catalog")
    return submissions.ingest_submissions_stream(spark, folder, f"{run}/table", f"{run}/checkpoint")


def streaming_budget_refresh(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "budget_stream")
    return submissions.streaming_budget_refresh(spark, folder, f"{run}/store", f"{run}/checkpoint")


def streaming_request_resolution(spark: SparkSession, folder: str) -> DataFrame:
    run = _run_dir(spark, "requests")
    return requests.streaming_request_resolution(
        spark, folder, read_table(spark, folder, "portfolios"), f"{run}/answers", f"{run}/checkpoint")


# ---------------------------------------------------------------- model internals

loan_book_rates = job(loans.loan_book_rates)
loan_interest_income = job(loans.loan_interest_income)
loan_funding_cost = job(loans.loan_funding_cost)
loan_income = job(loans.loan_income)
bad_bank_transfer = job(credit.bad_bank_transfer)
provision_stock = job(credit.provision_stock)
provision_expense = job(credit.provision_expense)
card_current_balance = job(cards.card_current_balance)
card_delinquency_ladder = job(cards.card_delinquency_ladder)
card_average_balance = job(cards.card_average_balance)
card_net_interest = job(cards.card_net_interest)
card_fee_income = job(cards.card_fee_income)


def card_net_fees(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_net_fees(_inputs(spark, folder))
