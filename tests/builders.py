"""Small hand-made input tables for worked examples (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from budgetry.sources.tables import SCHEMAS, Inputs

TABLES = ["portfolios", "driver_cells", "flow_rates", "member_rates", "opening_balances", "promo_terms",
          "tenor_terms"]


def portfolio(pid: str, cls: str, months: int = 3, method: str | None = None, product: str = "p",
              sub: str = "s", start=(2025, 1)) -> tuple:
    return (pid, f"/in/{pid}.xlsx", cls, product, sub, start[1], start[0], months, method,
            dt.datetime(2025, 1, 1))


def inputs(spark, **rows) -> Inputs:
    frames = {t: spark.createDataFrame(rows.get(t, []), SCHEMAS[t]) for t in TABLES}
    return Inputs(**frames)


def drivers(pid: str, sheet: str, series: dict[str, dict[int, float]], scenario: str = "base") -> list[tuple]:
    return [(pid, scenario, sheet, name, t, float(v), None) for name, s in series.items() for t, v in s.items()]
