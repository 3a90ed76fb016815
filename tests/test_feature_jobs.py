"""Enrichment and feature families of the new transfers against their reference SQL.

All families are read from one feature table, which the jobs select their columns from.
"""

from __future__ import annotations

import numpy as np
import pytest

from fraudscope.operators import features as X
from fraudscope.plans import reference_sql as R
from fraudscope.plans import target_jobs as TJ
from fraudscope.session import stored
from tests.frames import assert_same, duck

FAMILIES = {
    "profile_zscores": R.PROFILE_ZSCORES, "profile_exceedance": R.PROFILE_EXCEEDANCE, "activity_volume": R.ACTIVITY_VOLUME,
    "pair_anomaly": R.PAIR_ANOMALY, "recent_activity": R.RECENT_ACTIVITY, "burst_acceleration": R.BURST_ACCELERATION,
    "activity_density": R.ACTIVITY_DENSITY, "mule_signals": R.MULE_SIGNALS, "risk_interactions": R.RISK_INTERACTIONS,
    "collector_signals": R.COLLECTOR_SIGNALS, "inflow_acceleration": R.INFLOW_ACCELERATION}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def feature_table(spark, path):
    return stored(TJ.build_features_test(spark, path), "features")


@pytest.mark.parametrize("job,sql", [(TJ.enrich_origin, R.ENRICH_ORIGIN), (TJ.enrich_dest, R.ENRICH_DEST)])
def test_profiles_of_new_transfers(spark, path, job, sql):
    assert_same(job(spark, path), duck(path, sql), ["id"])


def test_cold_start_values(spark, path):
    got = TJ.fill_cold_start(spark, path).toPandas().sort_values("id")
    want = duck(path, R.FILL_COLD_START).sort_values("id")
    assert got["id"].tolist() == want["id"].tolist()
    assert np.allclose(np.array(got["profile"].tolist()), np.array(want["profile"].tolist()), rtol=1e-9)


@pytest.mark.parametrize("name", FAMILIES)
def test_feature_family(path, feature_table, name):
    assert_same(feature_table.select("id", *getattr(X, name)()), duck(path, FAMILIES[name]), ["id"], atol=1e-6)


def test_family_jobs_select_their_columns(spark, path, feature_table):
    assert TJ.mule_signals(spark, path).columns == ["id", *X.mule_signals()]
