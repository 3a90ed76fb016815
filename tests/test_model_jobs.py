"""Boosted-tree jobs: fold learners, early stopping, feature ranking, backtest and final scores.

Learners are random, so these tests check the stated properties of each output rather
than exact values: probabilities in range, one row per key, a blend equal to its parts,
and scores that rank frauds above the base rate.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import evaluation as E
from fraudscope.operators import features as X
from fraudscope.plans import model_jobs as MJ
from fraudscope.plans.context import LedgerData

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def path(data_root):
    return f"{data_root}/{FOLDER}"


def test_early_stop_has_one_row_per_fold_and_learner(spark, path):
    rows = MJ.early_stop(spark, path).collect()
    assert len(rows) == 6
    assert {(r["cut"], r["learner"]) for r in rows} == {(c, n) for c in (75, 85, 95) for n in ("a", "b")}
    assert all(1 <= r["best_trees"] <= 3000 for r in rows)


@pytest.mark.parametrize("job", [MJ.fit_booster_a, MJ.fit_booster_b])
def test_fold_learners_score_every_risky_validation_row(spark, path, job):
    scores = job(spark, path)
    assert scores.columns == ["cut", "id", "p"]
    data = LedgerData(spark, path)
    for cut in (75, 85, 95):
        got = scores.where(F.col("cut") == cut)
        want = data.risk_history.where(F.col("period") >= cut)
        assert got.count() == want.count() == got.select("id").distinct().count()
        assert got.where(F.col("p").isNull() | (F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_backtest_counts_and_blend(spark, path):
    rows = MJ.temporal_backtest(spark, path).orderBy("cut").collect()
    data = LedgerData(spark, path)
    assert [r["cut"] for r in rows] == [75, 85, 95]
    for r in rows:
        valid = data.history.where(F.col("period") >= r["cut"])
        assert r["valid_rows"] == valid.count()
        assert r["valid_frauds"] == valid.where(F.col("fraud_flag") == 1).count()
        assert r["fit_rows"] == data.risk_history.where(F.col("period") < r["cut"] - 15).count()
        assert r["ap_blend"] >= r["ap_b"] - 1e-12
        assert r["ap_blend"] > r["valid_frauds"] / r["valid_rows"]
        assert r["best_weight"] in (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)


def test_top_features_are_feature_columns_in_rank_order(spark, path):
    rows = MJ.top_features(spark, path).orderBy("rank").collect()
    assert 0 < len(rows) <= 20
    names = set(X.feature_columns())
    assert all(r["feature"] in names and r["importance"] > 0 for r in rows)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(rows, rows[1:]))


def test_seed_ensemble_is_the_blend_of_its_learners(spark, path):
    out = MJ.seed_ensemble(spark, path).toPandas()
    targets = LedgerData(spark, path).targets.count()
    assert len(out) == targets == out["id"].nunique()
    for col in ("p_a", "p_b", "p"):
        assert out[col].between(0, 1).all()
    w = MJ._table_settings(LedgerData(spark, path))["mean_weight"]
    assert ((w * out["p_a"] + (1 - w) * out["p_b"] - out["p"]).abs() <= 1e-9).all()


def test_final_scores_cover_the_template_and_zero_other_operations(spark, path, tmp_path):
    data = LedgerData(spark, path)
    scores = MJ.score_new_transactions(spark, path, path=str(tmp_path / "scores.csv")).toPandas()
    template = data.template.select("id").toPandas()
    assert sorted(scores["id"]) == sorted(template["id"])
    assert scores["target"].between(0, 1).all() and scores["target"].notna().all()
    risky = set(data.targets.select("id").toPandas()["id"])
    assert (scores.loc[~scores["id"].isin(risky), "target"] == 0).all()


def test_fold_scores_beat_base_rate(spark, path):
    data = LedgerData(spark, path)
    for job, name in ((MJ.fit_booster_a, "a"), (MJ.fit_booster_b, "b")):
        labelled = job(spark, path).join(data.history.select("id", "fraud_flag"), "id")
        ap = E.average_precision(labelled.withColumnRenamed("p", "score"), ["cut"]).collect()
        for r in ap:
            rate = labelled.where(F.col("cut") == r["cut"]).agg(F.avg("fraud_flag")).first()[0]
            assert r["ap"] is None or rate == 0 or r["ap"] >= rate, (name, r)


def test_stop_curves_give_the_chosen_tree_counts(spark, path, tmp_path):
    curves = MJ.stop_curve_log(spark, path, path=str(tmp_path / "curves"))
    chosen = {tuple(r) for r in E.early_stop_from_curves(curves).collect()}
    assert chosen == {tuple(r) for r in MJ.early_stop(spark, path).collect()}
    ends = curves.groupBy("cut", "learner").agg(F.max("trees").alias("end"), F.count("*").alias("n")).collect()
    best = {(cut, learner): trees for cut, learner, trees, _ in chosen}
    assert all(r["end"] == r["n"] == min(3000, best[r["cut"], r["learner"]] + 100) for r in ends)


def test_overfit_check_counts_both_sides(spark, path):
    folds = {r["cut"]: r for r in MJ.temporal_backtest(spark, path).collect()}
    rows = MJ.overfit_check(spark, path).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["fit_rows"] == folds[r["cut"]]["fit_rows"] and r["valid_frauds"] == folds[r["cut"]]["valid_frauds"]
        assert r["ap_fit"] > r["fit_frauds"] / r["fit_rows"] and r["gap"] == r["ap_fit"] - r["ap_valid"]
        assert 0 <= r["ap_valid"] <= 1 and r["ap_fit"] <= 1
