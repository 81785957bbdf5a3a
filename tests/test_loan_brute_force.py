"""The loan book model checked against a plain Python loop over the same tables.

NaN stands for a missing value in the loop; the Spark side gives NULL.
"""

import calendar
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from budgetry.operators import loans
from budgetry.sources.tables import Inputs

B = ["B0", "B1A", "B1B", "B2", "B3", "B4+", "other", "new_sale"]
GB = B[:5]
NAN = float("nan")
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                              0x202F, 0x205F, 0x3000])


def _norm(s):
    return "".join(ch for ch in s.lower() if ch not in WS)


def _div(a, b):
    return NAN if b == 0 or math.isnan(b) else a / b


def _num(v):
    return 0.0 if v is None or pd.isna(v) else float(v)


def _expected(folder):
    t_ = {t: pd.read_parquet(os.path.join(folder, f"{t}.parquet")).drop_duplicates()
          for t in ["portfolios", "driver_cells", "flow_rates", "member_rates", "opening_balances", "promo_terms"]}
    pf = t_["portfolios"]
    pf = pf[~pf.source_file.str.rsplit("/", n=1).str[-1].str.startswith("~$") & (pf.num_months >= 1)]
    pf = pf[pf.product_class.map(_norm) == "loan"].set_index("portfolio_id")
    ids = set(pf.index)
    cells = t_["driver_cells"][t_["driver_cells"].portfolio_id.isin(ids)]
    drv = {(r.portfolio_id, r.scenario, r.sheet, r.driver, r.t): _num(r.value) for r in cells.itertuples()}
    supplied = defaultdict(set)
    for r in cells.itertuples():
        supplied[(r.portfolio_id, r.scenario, r.sheet)].add(r.t)
    rate = {(r.portfolio_id, r.scenario, r.from_bucket, r.to_bucket, r.t): _num(r.rate)
            for r in t_["flow_rates"].itertuples() if r.portfolio_id in ids}
    mem = {(r.portfolio_id, r.scenario, r.sheet, r.member, r.t): _num(r.value)
           for r in t_["member_rates"].itertuples() if r.portfolio_id in ids}
    promos = defaultdict(set)
    for (p, s, sheet, m, t) in mem:
        if sheet == "promo_proportion":
            promos[(p, s)].add(m)
    terms = {(r.portfolio_id, r.scenario, r.promo): r for r in t_["promo_terms"].itertuples() if r.portfolio_id in ids}
    opening = defaultdict(float)
    for r in t_["opening_balances"].itertuples():
        if r.portfolio_id in ids:
            opening[(r.portfolio_id, r.book, r.bucket, r.t)] += _num(r.balance)

    out = {}
    for (p, s, sheet) in sorted(supplied):
        if sheet not in ("other_inputs_new", "other_inputs_old"):
            continue
        book = sheet.rsplit("_", 1)[1]
        info = pf.loc[p]
        n_months = int(info.num_months)
        first = min(min(supplied[(p, s, sheet)]), 0)

        def d(name, t, p=p, s=s, sheet=sheet):
            return drv.get((p, s, sheet, name, t), 0.0)

        D = {t: d("disbursement", t) for t in range(first - 1, n_months)}
        D[first - 1] = 0.0
        cum = {}
        run = 0.0
        for t in range(first, n_months):
            run += D[t]
            cum[t] = run
        cum[first - 1] = 0.0
        method = (info.payment_method or "").lower() if isinstance(info.payment_method, str) else ""

        principal = {}
        prev_i = 0.0
        for t in range(n_months):
            tenor, grace = d("tenor", t), d("grace_period", t)
            if book == "old":
                v = 0.0
            elif method == "eqp":
                v = 0.0 if t < grace else prev_i + _div(D[t - 1], tenor)
            elif method == "emi":
                i = d("lifetime_interest", t) / 12
                if t < grace:
                    v = 0.0
                elif tenor == 0:
                    v = NAN
                elif i == 0:
                    v = cum[t - 1] / tenor
                else:
                    v = _div(cum[t - 1] * i * (1 + i) ** ((t + 1) / 2 - 1), (1 + i) ** tenor - 1)
            else:
                v = 0.0 if t < grace or t < tenor else D.get(t - tenor, 0.0) if float(t - tenor).is_integer() else 0.0
            principal[t] = v
            prev_i = v

        def r(i, j, t, p=p, s=s):
            return rate.get((p, s, i, j, t), 0.0)

        e = [opening.get((p, book, b, -1), 0.0) for b in B]
        adj = prepay = in0 = out0 = 0.0
        y = f = 0.0
        prev = None
        for t in range(n_months):
            tenor = d("tenor", t)
            outf = [e[i] * sum(r(B[i], B[j], t) for j in range(8)) for i in range(8)]
            inf = [sum(r(B[i], B[j], t) * e[i] for i in range(8)) for j in range(8)]
            adj = adj + _div(in0 - out0 - prepay, tenor)
            due = (d("system_payment_forecast", t) + adj + principal[t]) * (1 - d("unpaid_by_schedule_rate", t))
            prepay = (e[0] - due) * d("early_termination_rate", t)
            pay = [-due - prepay] + [mem.get((p, s, "paid_off_rate", b, t), 0.0) * e[k + 1]
                                     for k, b in enumerate(B[1:5])] + [0.0, 0.0, 0.0]
            Dt = D[t]
            nbb = d("newsale_to_bb_rate", t) * Dt
            n = [Dt * r("new_sale", b, t) for b in B]
            n[0] = Dt - sum(n[1:5]) + nbb
            new_e = [e[i] - outf[i] + inf[i] + pay[i] + n[i] if i < 5 else 0.0 for i in range(8)]

            def m(i, j, t=t):
                return r(i, j, t) * e[B.index(i)]

            stay = {b: e[k] + pay[k] - outf[k] for k, b in enumerate(B)}
            to_n0 = {"B0": stay["B0"] + m("B0", "B1A"), "B1A": stay["B1A"] + m("B1A", "B0")}
            for b in ["B1B", "B2", "B3"]:
                to_n0[b] = m(b, "B0") + m(b, "B1A")
            to_ovd = {b: sum(m(b, j) for j in ["B1B", "B2", "B3"]) for b in B}
            for b in ["B1B", "B2", "B3"]:
                to_ovd[b] += stay[b]
            pk = dict(zip(B, pay))
            n0_n0 = to_n0["B0"] + to_n0["B1A"] - pk["B0"] / 2 - pk["B1A"] / 2
            n0_ovd = to_ovd["B0"] + to_ovd["B1A"]
            ovd_paid = sum(to_ovd[b] - pk[b] / 2 for b in ["B1B", "B2", "B3"])
            upflow = sum(stay[b] - pk[b] for b in ["B1B", "B2", "B3"]) + m("B3", "B1B") + m("B3", "B2") + m("B2", "B1B")
            ovd_n0 = sum(to_n0[b] for b in ["B1B", "B2", "B3"])
            bb = (inf[5] - nbb) / 2
            newsale = Dt / 2 + nbb / 4
            adb = n0_n0 + n0_ovd + ovd_paid + ovd_n0 + bb + newsale
            n_n0 = Dt + nbb - sum(n[2:5])
            eop = sum(new_e[:5])

            share = {pr: mem.get((p, s, "promo_proportion", pr, t)) for pr in promos[(p, s)]}
            share = {k: v for k, v in share.items() if v is not None}
            if book == "new":
                ys = sum(mem[(p, s, "cii_rate_promo", pr, t)] * sh * Dt for pr, sh in share.items()
                         if (p, s, "cii_rate_promo", pr, t) in mem)
                fs = sum(_num(terms[(p, s, pr)].ftp_rate_promo) * sh * Dt for pr, sh in share.items()
                         if (p, s, pr) in terms)
                y_new = 0.0 if Dt == 0 else ys / Dt
                f_new = 0.0 if Dt == 0 else -fs / Dt
                y_step = f_step = 0.0
                for (pp, ss, pr), tm in terms.items():
                    if (pp, ss) != (p, s):
                        continue
                    pt = 0 if pd.isna(tm.promo_time) else int(tm.promo_time)
                    if t >= pt and t > 0 and cum[t - 1] != 0:
                        src = t - pt
                        w = mem.get((p, s, "promo_proportion", pr, src), 0.0) * D.get(src, 0.0) / cum[t - 1]
                        y_step += w * (tm.postpromo - mem.get((p, s, "cii_rate_promo", pr, t), 0.0))
                        f_step += w * (tm.ftp_rate_promo - tm.ftp_rate_postpromo)
                if t == 0:
                    y = f = 0.0
                else:
                    y = _div(prev["to_n0"] * (y + y_step) + prev["n_n0"] * prev["y_new"], prev["n0e"])
                    f = _div(prev["to_n0"] * (f + f_step) + prev["n_n0"] * prev["f_new"], prev["n0e"])
            else:
                y, f = d("cii_rate_n0_n0_oldbook", t), d("ftp_rate_n0_n0_oldbook", t)
                y_new = f_new = 0.0
            month = (info.start_month - 1 + t) % 12 + 1
            year = info.start_year + (info.start_month - 1 + t) // 12
            days = calendar.monthrange(year, month)[1]

            def acc(x, rr, days=days):
                return x * rr / 360 * days

            cii = (acc(n0_n0, y) + acc(n0_ovd, d("cii_rate_n0_ovd", t))
                   + (acc(newsale, y_new) if book == "new" else 0.0)
                   + acc(upflow, d("cii_rate_ovd_paid_adjust", t) * y) + acc(ovd_n0, d("cii_rate_ovd_n0_adjust", t) * y)
                   + acc(bb, d("cii_rate_ovd_bb", t)))
            ftp = (acc(n0_n0, f) + acc(n0_ovd, d("ftp_rate_n0_ovd", t))
                   + (acc(newsale, d("ftp_newsale_adjust", t) * f_new) if book == "new" else 0.0)
                   + acc(ovd_paid, d("ftp_rate_ovd_paid", t)) + acc(ovd_n0, d("ftp_rate_ovd_n0", t))
                   + acc(bb, d("ftp_rate_ovd_bb", t)))
            nii = (cii + ftp + d("prepayment_fee_rate", t) * prepay + d("nii_commission_rate", t) * Dt
                   + d("other_nii_limit", t) + d("other_nii_other", t))
            nfi = (D[t - 1] / 3 + 2 * Dt / 3) * d("nfi_to_disbursement", t)
            out[(p, s, book, t)] = (eop, adb, nii, nfi, nii + nfi)
            prev = {"to_n0": sum(to_n0[b] for b in GB), "n_n0": n_n0, "y_new": y_new, "f_new": f_new,
                    "n0e": new_e[0] + new_e[1]}
            in0, out0 = inf[0], outf[0]
            e = new_e
    return out


def _close(a, b):
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None or math.isnan(a)
    return a is not None and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-6)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_loan_books_match_a_plain_loop(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    want = _expected(folder)
    inputs = Inputs.read(spark, folder)
    got = {}
    for r in loans.loan_book_income(inputs).select(
            "portfolio_id", "scenario", "book", "t", "eop", "adb", "nii", "nfi", "toi").collect():
        got[(r.portfolio_id, r.scenario, r.book, r.t)] = (r.eop, r.adb, r.nii, r.nfi, r.toi)
    assert set(got) == set(want)
    assert sum(1 for v in want.values() if not math.isnan(v[2])) > len(want) / 2
    bad = [(k, got[k], v) for k, v in want.items() if not all(_close(a, b) for a, b in zip(got[k], v))]
    assert not bad, bad[:3]
