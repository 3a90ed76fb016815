"""Feature rows of all backtest folds, built together, against one fold built alone and against NumPy's quartiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators import features as X
from fraudscope.operators.enrich import build_snapshot
from fraudscope.plans import model_jobs as MJ
from fraudscope.plans.context import LedgerData


@pytest.fixture(scope="module")
def stored_rows(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("folds") / "features")
    return MJ.fold_features(spark, f"{data_root}/sf0.001", path=path).toPandas()


def test_each_fold_equals_its_slice_alone(spark, data_root, stored_rows):
    data, names = LedgerData(spark, f"{data_root}/sf0.001"), sorted(X.feature_columns())
    history = data.stored_history
    snap = build_snapshot(history.where("period < 70"))
    risky = history.where("operation = 'op_03'")
    for role, rows, loo in (("fit", "period < 70", True), ("stop", "period between 70 and 84", False), ("validate", "period >= 85", False)):
        want = X.build_features(risky.where(rows), snap, loo=loo).select("id", *[F.col(n).cast("double") for n in names]).toPandas()
        got = stored_rows[(stored_rows["cut"] == 85) & (stored_rows["role"] == role)].sort_values("id")
        want = want.sort_values("id")
        assert got["id"].tolist() == want["id"].tolist() and len(want)
        assert np.allclose(np.array(got["features"].tolist(), dtype=float), want[names].to_numpy(dtype=float), atol=1e-6, equal_nan=True)


def test_drift_reports_the_stored_rows(spark, data_root, stored_rows):
    names = sorted(X.feature_columns())
    drift = MJ.fold_feature_drift(spark, f"{data_root}/sf0.001").toPandas().set_index(["cut", "feature"])
    assert len(drift) == 3 * len(names)
    for cut in (75, 85, 95):
        for side, role in (("fit", "fit"), ("valid", "validate")):
            part = stored_rows[(stored_rows["cut"] == cut) & (stored_rows["role"] == role)]
            values = np.array(part["features"].tolist(), dtype=float)
            for k, name in enumerate(names):
                own = values[~np.isnan(values[:, k]), k]
                want = [own.mean(), *np.quantile(own, [0.25, 0.5, 0.75]), 1 - len(own) / len(values)]
                got = [drift.loc[cut, name][f"{side}_{c}"] for c in ("mean", "q25", "median", "q75", "missing")]
                assert np.allclose(got, want, rtol=1e-9, atol=1e-6), (cut, name, got, want)


def test_the_widest_profiles_are_joined_last(spark, data_root):
    data = LedgerData(spark, f"{data_root}/sf0.001")
    plan = X.build_features(data.targets, data.snapshot)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert ["origin_account" in line for line in joins] == [False, True, True]
    below = plan[plan.index(joins[0]):]
    assert "mismatch_orig" not in below and "amt_ratio_orig" not in below
