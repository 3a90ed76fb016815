"""Stored profiles give the same features as profiles built from the history."""

from __future__ import annotations

import pytest

from fraudscope.operators import features as X
from fraudscope.operators.enrich import load_snapshot
from fraudscope.plans import history_jobs as HJ
from fraudscope.plans.context import LedgerData
from tests.frames import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_snapshot_enriches_like_live_one(spark, data_root, folder, tmp_path):
    path = f"{data_root}/{folder}"
    target = str(tmp_path / "snapshot")
    summary = {r["table"]: r["rows"] for r in HJ.profile_snapshot_store(spark, path, path=target).collect()}
    data = LedgerData(spark, path)
    assert summary["scalars"] == 1
    assert summary["origin"] == data.snapshot.origin.count()
    assert summary["pair"] == data.snapshot.pair.count()
    live = X.build_features(data.targets, data.snapshot)
    stored = X.build_features(data.targets, load_snapshot(spark, target))
    assert_same(stored, live.toPandas(), ["id"])
