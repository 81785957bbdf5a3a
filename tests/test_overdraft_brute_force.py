"""The overdraft balance roll and income checked against a plain Python loop over the same tables."""

import calendar
import math
import os

import pandas as pd
import pytest

from budgetry.operators import overdrafts
from budgetry.sources.tables import Inputs

BUCKETS = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other", "new_sale"]
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                              0x202F, 0x205F, 0x3000])


def _norm(s: str) -> str:
    return "".join(ch for ch in s.lower() if ch not in WS)


def _expected(folder: str) -> tuple[dict, dict]:
    read = {t: pd.read_parquet(os.path.join(folder, f"{t}.parquet"))
            for t in ["portfolios", "driver_cells", "flow_rates", "member_rates", "opening_balances"]}
    pf = read["portfolios"]
    pf = pf[~pf.source_file.str.rsplit("/", n=1).str[-1].str.startswith("~$") & (pf.num_months >= 1)]
    pf = pf[pf.product_class.map(_norm) == "overdraft"].set_index("portfolio_id")
    cells = read["driver_cells"]
    cells = cells[cells.portfolio_id.isin(pf.index) & (cells.sheet == "other_inputs")].drop_duplicates()
    rates = read["flow_rates"]
    rates = rates[rates.portfolio_id.isin(pf.index)].drop_duplicates()
    members = read["member_rates"]
    members = members[members.portfolio_id.isin(pf.index)].drop_duplicates()
    opening = read["opening_balances"]
    opening = opening[opening.portfolio_id.isin(pf.index) & (opening.t == -1)].drop_duplicates()

    drv = {(r.portfolio_id, r.scenario, r.driver, r.t): r.value for r in cells.itertuples()}
    rate = {(r.portfolio_id, r.scenario, r.from_bucket, r.to_bucket, r.t): r.rate for r in rates.itertuples()}
    mem = {(r.portfolio_id, r.scenario, r.sheet, r.member, r.t): r.value for r in members.itertuples()}
    open_ = {}
    for r in opening.itertuples():
        v = 0.0 if pd.isna(r.balance) else r.balance
        open_[(r.portfolio_id, r.bucket)] = open_.get((r.portfolio_id, r.bucket), 0.0) + v

    def d(key, name, t):
        v = drv.get((*key, name, t))
        return 0.0 if v is None or pd.isna(v) else v

    balances, income = {}, {}
    for key in sorted({(r.portfolio_id, r.scenario) for r in cells.itertuples()}):
        p = pf.loc[key[0]]
        e = {b: (open_.get((key[0], b), 0.0) if b != "new_sale" else 0.0) for b in BUCKETS}
        prev_eop = sum(e[b] for b in BUCKETS[:5])
        for t in range(int(p.num_months)):
            def r(i, j):
                v = rate.get((*key, i, j, t))
                return 0.0 if v is None or pd.isna(v) else -v

            def m(sheet, b):
                v = mem.get((*key, sheet, b, t))
                return 0.0 if v is None or pd.isna(v) else v

            D = d(key, "disbursement", t)
            out = {b: sum(r(b, j) for j in BUCKETS) * e[b] for b in BUCKETS}
            inn = {b: sum(r(i, b) * e[i] for i in BUCKETS) for b in BUCKETS}
            n = {b: D * r("new_sale", b) for b in BUCKETS[1:7]}
            n["B0"] = D - sum(n.values()) + D * d(key, "newsale_rate_closed_in_month", t)
            new = {}
            for b in BUCKETS[:7]:
                draw = D if b == "B0" else m("increase_in_month_rate", b) * e[b]
                new[b] = e[b] * (1 + m("paid_off_rate", b)) - out[b] + inn[b] + n[b] + draw
            new["new_sale"] = 0.0
            e = new
            for b in BUCKETS[:7]:
                balances[(*key, t, b)] = e[b]
            eop = sum(e[b] for b in BUCKETS[:5])
            raw = drv.get((*key, "adb_factor", t))
            factor = 2.0 if raw is None or pd.isna(raw) else raw
            adb = None if factor == 0 else (prev_eop + eop) / factor
            month = (p.start_month - 1 + t) % 12 + 1
            year = p.start_year + (p.start_month - 1 + t) // 12
            days = calendar.monthrange(year, month)[1]
            nii = None if adb is None else adb * (d(key, "ftp_rate", t) + d(key, "cii_rate", t)) / 360 * days \
                + d(key, "other_nii", t)
            nfi = d(key, "account_number", t) * d(key, "fee_per_account", t)
            income[(*key, t)] = (eop, adb, nii, nfi, None if nii is None else nii + nfi)
            prev_eop = eop
    return balances, income


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_overdraft_roll_matches_a_plain_loop(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want_bal, want_inc = _expected(folder)
    inputs = Inputs.read(spark, folder)
    got_bal = {(r.portfolio_id, r.scenario, r.t, r.bucket): r.balance
               for r in overdrafts.overdraft_bucket_balances(inputs).collect()}
    assert set(got_bal) == set(want_bal)
    for k, v in want_bal.items():
        assert _close(got_bal[k], v), (k, got_bal[k], v)
    got_inc = {(r.portfolio_id, r.scenario, r.t): (r.eop, r.adb, r.nii, r.nfi, r.toi)
               for r in overdrafts.overdraft_income(inputs).collect()}
    assert set(got_inc) == set(want_inc)
    for k, v in want_inc.items():
        assert all(_close(a, b) for a, b in zip(got_inc[k], v)), (k, got_inc[k], v)
