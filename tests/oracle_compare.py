"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["portfolios", "driver_cells", "flow_rates", "member_rates", "opening_balances", "promo_terms",
          "tenor_terms", "report_requests"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = []
    for rec in df[cols].itertuples(index=False):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif hasattr(v, "isoformat") and not isinstance(v, str):
                out.append(str(pd.Timestamp(v).date()) if len(str(v)) <= 10 or str(v).endswith("00:00:00")
                           else str(v))
            elif isinstance(v, float):
                out.append(float(v))
            else:
                out.append(v.item() if hasattr(v, "item") else v)
        rows.append(tuple(out))
    return rows


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(f"{float(v):.6g}"), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-7) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(_normal(got, cols), key=_key)
    b = sorted(_normal(expected, cols), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_), (c, ra, rb)
            elif isinstance(va, int) and isinstance(vb, int):
                assert va == vb, (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
