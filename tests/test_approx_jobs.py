"""Approximate jobs checked against exact values with their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.plans import history_jobs as HJ
from fraudscope.plans import reference_sql as R
from fraudscope.plans import score_jobs as SJ
from tests.frames import duck


def _rank_ok(values: np.ndarray, est: float, q: float) -> bool:
    k = len(values)
    e = max(1.0, 0.01 * k)
    at_most = (values <= est).sum()
    below = (values < est).sum()
    return est in values and at_most >= q * k - e and below <= q * k + e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    amounts = duck(path, R.LEDGER_INGEST)["amount"].dropna().to_numpy()
    est = HJ.approx_history_median(spark, path).first()["med_approx"]
    assert _rank_ok(amounts, est, 0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_origin_q75_rank(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    h = duck(path, R.LEDGER_INGEST)
    clean = h[h["operation"] != "op_03"]
    groups = {k: g["amount"].dropna().to_numpy() for k, g in clean.groupby("origin_account")}
    got = {r["origin_account"]: r["orig_clean_q75_approx"] for r in HJ.approx_origin_q75(spark, path).collect()}
    assert set(got) == set(groups)
    for acct, vals in groups.items():
        if len(vals) == 0:
            assert got[acct] is None
        else:
            assert _rank_ok(vals, got[acct], 0.75), acct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_degree_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = duck(path, R.COUNTERPARTY_DEGREE).set_index(["account", "role"])
    got = HJ.approx_counterparty_degree(spark, path).toPandas().set_index(["account", "role"])
    assert set(got.index) == set(exact.index)
    j = exact.join(got)

    def ok(x, y):
        return (abs(x - y) <= 1) if x < 20 else (abs(x - y) <= 0.05 * x)

    good = [ok(a, b) for a, b in zip(j["n_counterparties"], j["n_counterparties_approx"])]
    assert np.mean(good) >= 0.99
    dest = j[j.index.get_level_values("role") == "destination"]
    good3 = [ok(a, b) for a, b in zip(dest["n_counterparties_op03"], dest["n_counterparties_op03_approx"])]
    assert np.mean(good3) >= 0.99
    assert j[j.index.get_level_values("role") == "origin"]["n_counterparties_op03_approx"].isna().all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_average_precision_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = duck(path, R.AVERAGE_PRECISION).set_index(["cut", "learner"])
    got = SJ.approx_average_precision(spark, path).toPandas().set_index(["cut", "learner"])
    j = exact.join(got, rsuffix="_g")
    assert (j["n_rows"] == j["n_rows_g"]).all() and (j["n_frauds"] == j["n_frauds_g"]).all()
    assert (abs(j["ap"] - j["ap_approx"]) <= 0.005).all()
