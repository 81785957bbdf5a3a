"""budgetry: a retail bank's monthly budget forecast as Spark DataFrame jobs.

From long tables of monthly assumptions (one workbook per portfolio) it
forecasts balances, delinquency migration, interest and fee income,
funding cost and credit provisions for loans, overdrafts, credit cards,
deposits, investments and insurance, then consolidates them up the
class / product / subproduct tree with ratios and period summaries.
"""
