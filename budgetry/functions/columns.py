"""Column expressions shared by every model.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six product classes a model exists for, as normalised keys.
PRODUCT_CLASSES = ["loan", "overdraft", "creditcard", "deposit", "investment", "insurance"]

# Delinquency buckets of loans and overdrafts, in sheet order; B0..B3 form the good bank.
LOAN_BUCKETS = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other", "new_sale"]
GOOD_BANK = ["B0", "B1A", "B1B", "B2", "B3"]

# Card delinquency ladder, in order; B0..B3 form the good bank.
CARD_BUCKETS = ["B0", "B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B9",
                "B10", "B11", "B12", "B13", "B24", "B36"]
CARD_GOOD_BANK = ["B0", "B1", "B2", "B3"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Lower-case and remove every Unicode white-space character (no-break spaces included)."""
    return F.regexp_replace(F.lower(col(c)), r"(?U)\s+", "")


def file_name(c) -> Column:
    """Part of a path after its last '/'."""
    return F.regexp_extract(col(c), r"[^/]*$", 0)


def is_lock_file(c) -> Column:
    """Editor lock files (names starting with '~$') are not workbooks."""
    return file_name(c).startswith("~$")


def div(a, b) -> Column:
    """Division that gives NULL instead of an error, NaN or infinity when ``b`` is 0."""
    return F.try_divide(col(a), col(b))


def z(c) -> Column:
    """NULL as 0."""
    return F.coalesce(col(c), F.lit(0.0))


def month_start(start_year, start_month, t) -> Column:
    """First day of the month ``t`` months after (start_month, start_year)."""
    return F.add_months(F.make_date(col(start_year), col(start_month), F.lit(1)), col(t))


def days_in_month(month) -> Column:
    return F.dayofmonth(F.last_day(col(month)))


def month_label(month) -> Column:
    """English month name and four-digit year, e.g. 'January 2025'."""
    return F.date_format(col(month), "MMMM yyyy")


def acc(amount, rate, days) -> Column:
    """Actual/360 accrual of ``rate`` on ``amount`` over ``days`` days."""
    return col(amount) * col(rate) / F.lit(360.0) * col(days)


def let(value: Column, fn) -> Column:
    """Bind ``value`` once and use it several times in ``fn`` without repeating its expression tree."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def arr_sum(a: Column) -> Column:
    """Sum of a numeric array; NULL elements propagate."""
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)


def at(a: Column, i: int) -> Column:
    """0-based element of an array."""
    return F.element_at(a, i + 1)


def member_array(df, keys, member: str, value: str, members, name: str, fill: float | None = 0.0):
    """One row per key with ``name``: the value of each listed member, in list order.

    A member without a row is ``fill`` (NULL when ``fill`` is None).  One
    aggregate (combined map-side before the shuffle), written as a single
    SQL expression so the per-member terms are built on the JVM side.
    """
    keys = list(keys)
    terms = [f"max(CASE WHEN `{member}` = '{m}' THEN `{value}` END)" for m in members]
    if fill is not None:
        terms = [f"coalesce({t}, CAST({fill!r} AS DOUBLE))" for t in terms]
    return df.groupBy(*keys).agg(F.expr(f"array({', '.join(terms)})").alias(name))


def pivot_max(df, keys, name_col: str, value: Column, names):
    """One row per key and one column per listed name: the max ``value`` of rows with that name.

    A single aggregate with one conditional max per name (no separate pivot
    pass), so the rows are shuffled once, after map-side combining.
    """
    keys = list(keys)
    rows = df.withColumn("_v", value)
    return rows.groupBy(*keys).agg(
        *[F.expr(f"max(CASE WHEN `{name_col}` = '{n}' THEN _v END)").alias(n) for n in names])
