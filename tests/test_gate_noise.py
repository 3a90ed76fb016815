"""The gate's jackknife error against recomputing every average precision without each period."""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.plans import score_jobs as SJ
from fraudscope.plans.context import LedgerData


def best_ap(rows) -> float:
    best = 0.0
    for w in (0.0, 0.1, 0.2, 0.3, 0.4, 0.5):
        score = (w * rows["score_a"] + (1 - w) * rows["score_b"]).round(9).to_numpy()
        flag, ap = rows["fraud_flag"].to_numpy(), 0.0
        for threshold in np.unique(score[flag == 1]):
            ap += flag[score == threshold].sum() / flag.sum() * flag[score >= threshold].mean()
        best = max(best, ap)
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_recomputation_for_each_period(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = SJ._scored_validation(LedgerData(spark, path)).toPandas()
    periods = sorted(rows.loc[rows["cut"] == 75, "period"].unique())
    folds = [rows[rows["cut"] == cut] for cut in (75, 85, 95)]
    without = np.array([np.mean([best_ap(f[f["period"] != p]) for f in folds]) for p in periods])
    got = SJ.gate_noise(spark, path).first()
    k = len(periods)
    want = (np.mean([best_ap(f) for f in folds]), np.sqrt((k - 1) / k * ((without - without.mean()) ** 2).sum()), k,
            without.min(), without.max())
    assert np.allclose(tuple(got), want, atol=1e-9)
