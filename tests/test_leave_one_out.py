"""Leave-one-out values against recomputation without the row, in exact fractions."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import isclose, sqrt

import pytest

from fraudscope.plans import target_jobs as TJ
from fraudscope.plans.context import LedgerData

FIELDS = ["id", "period", "operation", "amount", "origin_account", "destination_account", "destination_balance_before"]


def close(got, want) -> bool:
    return got == want or (got is not None and want is not None and isclose(got, want, rel_tol=1e-9, abs_tol=1e-7))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    path = f"{data_root}/{request.param}"
    rows = LedgerData(spark, path).history.select(*FIELDS).collect()
    return path, rows, [r for r in rows if r["operation"] == "op_03"]


def test_moments_equal_exact_fractions(spark, case):
    path, rows, risky = case
    families = {
        "orig_all": (rows, lambda r: r["origin_account"], "amount"), "dest_all": (rows, lambda r: r["destination_account"], "amount"),
        "orig_op03": (risky, lambda r: r["origin_account"], "amount"), "dest_op03": (risky, lambda r: r["destination_account"], "amount"),
        "pair": (risky, lambda r: (r["origin_account"], r["destination_account"]), "amount"),
        "dest_all_bal": (rows, lambda r: r["destination_account"], "destination_balance_before")}
    sums = {name: defaultdict(lambda: [0, Fraction(0), Fraction(0)]) for name in families}
    for name, (members, key, value) in families.items():
        for r in members:
            if r[value] is not None:
                x, total = Fraction(r[value]), sums[name][key(r)]
                total[0], total[1], total[2] = total[0] + 1, total[1] + x, total[2] + x * x
    got = {r["id"]: r for r in TJ.leave_one_out_stats(spark, path).collect()}
    assert len(got) == len(risky)
    for r in risky:
        for name, (_, key, value) in families.items():
            n, s, q = sums[name][key(r)]
            if name == "dest_all_bal":
                n = sums["dest_all"][key(r)][0]
            m, x, column = n - 1, r[value], "pair_amt" if name == "pair" else name
            if name != "dest_all_bal":
                assert got[r["id"]][f"{name}_n"] == max(m, 0)
            if m > 0:
                mean = None if x is None else (s - Fraction(x)) / m
                assert close(got[r["id"]][f"{column}_mean"], mean if mean is None else float(mean)), (name, r)
            var = None if m <= 1 or x is None else (q - Fraction(x) ** 2 - m * mean * mean) / (m - 1)
            want = 0.0 if m <= 1 else None if x is None else sqrt(max(var, 0))
            assert close(got[r["id"]][f"{column}_std"], want), (name, r, got[r["id"]][f"{column}_std"], want)


def test_activity_equals_recomputation_without_the_row(spark, case):
    path, rows, risky = case
    last = max(r["period"] for r in rows)
    by = {side: defaultdict(list) for side in ("origin_account", "destination_account")}
    for r in rows:
        for side, groups in by.items():
            groups[r[side]].append(r)

    def risk(part):
        return [r for r in part if r["operation"] == "op_03"]

    def n(part):
        return sum(r["amount"] is not None for r in part)

    def total(part):
        return float(sum(Fraction(r["amount"]) for r in part if r["amount"] is not None))

    got = {r["id"]: r for r in TJ.leave_one_out_activity(spark, path).collect()}
    assert len(got) == len(risky)
    for row in risky[:600]:    # recomputation takes the square of an account's rows
        out, into = ([r for r in by[side][row[side]] if r["id"] != row["id"]] for side in ("origin_account", "destination_account"))
        o20, o5, d20, d10, d5 = ([r for r in part if r["period"] > last - w] for part, w in
                                 ((out, 20), (out, 5), (into, 20), (into, 10), (into, 5)))
        want = [row["id"], len({r["destination_account"] for r in out}), len({r["origin_account"] for r in into}),
                len({r["origin_account"] for r in risk(into)}), n(o20), len({r["operation"] for r in o20}), total(o20), n(risk(o20)),
                total(risk(o20)), n(risk(o5)), n(d20), total(d20), n(risk(d20)), total(d10), n(risk(d10)), n(d5), total(d5),
                n(risk(d5))]
        assert all(map(close, got[row["id"]], want)), (got[row["id"]], want)
