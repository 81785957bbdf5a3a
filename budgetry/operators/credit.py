"""Credit views across the lending classes: bad-bank transfers, provision stock and charge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetry.functions import CARD_GOOD_BANK, GOOD_BANK
from budgetry.operators import cards, loans, overdrafts
from budgetry.sources.cells import KEY
from budgetry.sources.tables import Inputs

def _null_book():
    return F.lit(None).cast("string")


def bad_bank_transfer(inputs: Inputs) -> DataFrame:
    """Monthly balance moved from the good bank to the bad bank, loans (per book) and overdrafts."""
    lo = loans.loan_bad_bank_transfer(inputs).select(F.lit("loan").alias("product_class"), *KEY, "book", "t", "to_bb")
    od = overdrafts.overdraft_bad_bank_transfer(inputs).select(
        F.lit("overdraft").alias("product_class"), *KEY, _null_book().alias("book"), "t", "to_bb")
    return lo.unionByName(od)


def _provisions(inputs: Inputs) -> DataFrame:
    lo = loans.loan_provision(inputs).select(F.lit("loan").alias("product_class"), *KEY, "book", "t", "stock",
                                             "provision")
    od = overdrafts.overdraft_provision(inputs).select(F.lit("overdraft").alias("product_class"), *KEY,
                                                       _null_book().alias("book"), "t", "stock", "provision")
    cc = cards.card_provision_table(inputs).select(F.lit("creditcard").alias("product_class"), *KEY,
                                                   _null_book().alias("book"), "t", "stock", "provision")
    return lo.unionByName(od).unionByName(cc)


def provision_stock(inputs: Inputs) -> DataFrame:
    """Provision held per good-bank bucket and month: last month's balance at last month's rate."""
    p = _provisions(inputs)
    names = F.when(F.col("product_class") == "creditcard", F.array(*[F.lit(b) for b in CARD_GOOD_BANK])) \
        .otherwise(F.array(*[F.lit(b) for b in GOOD_BANK]))
    return p.select("product_class", *KEY, "book", "t", F.arrays_zip(names.alias("bucket"),
                                                                     F.col("stock").alias("stock")).alias("z")) \
        .select("product_class", *KEY, "book", "t", F.inline("z"))


def provision_expense(inputs: Inputs) -> DataFrame:
    """Monthly provision charge per loan book, overdraft and card portfolio."""
    return _provisions(inputs).select("product_class", *KEY, "book", "t", "provision")
