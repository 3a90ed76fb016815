"""Evaluation and publishing jobs against their reference SQL, plus hand-computed cases."""

from __future__ import annotations

import pytest

from fraudscope.operators import evaluation as E
from fraudscope.plans import reference_sql as R
from fraudscope.plans import score_jobs as SJ
from tests.frames import assert_same, duck

CASES = [
    (SJ.average_precision, R.AVERAGE_PRECISION, ["cut", "learner"]),
    (SJ.scatter_scores, R.SCATTER_SCORES, ["cut", "id"]),
    (SJ.blend_weight_search, R.BLEND_WEIGHT_SEARCH, ["cut"]),
    (SJ.early_stop_from_curves, R.EARLY_STOP_FROM_CURVES, ["cut", "learner"]),
    (SJ.backtest_summary, R.BACKTEST_SUMMARY, ["mean_ap"]),
    (SJ.blend_scores, R.BLEND_SCORES, ["cut", "id"]),
    (SJ.quality_gate, R.QUALITY_GATE, ["mean_ap"]),
    (SJ.score_summary, R.SCORE_SUMMARY, ["cut", "learner"]),
    (SJ.validate_scores, R.VALIDATE_SCORES, ["check"]),
    (SJ.scored_operation_counts, R.SCORED_OPERATION_COUNTS, ["operation"]),
    (SJ.fold_receiver_rate, R.FOLD_RECEIVER_RATE, ["cut", "id"]),
    (SJ.fold_receiver_rate_ap, R.FOLD_RECEIVER_RATE_AP, ["cut"]),
    (SJ.preview_scores, R.PREVIEW_SCORES, ["id"]),
    (SJ.write_scores_csv, R.SCORE_BY_RECEIVER_RATE, ["id"]),
    (SJ.score_by_receiver_rate, R.SCORE_BY_RECEIVER_RATE, ["id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql, keys):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path, sql), keys)


def test_average_precision_hand_case(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.0, 0), (0.0, 0)]
    df = spark.createDataFrame([(1, s, y) for s, y in rows], "g int, score double, fraud_flag int")
    out = E.average_precision(df, ["g"]).first()
    assert abs(out["ap"] - 0.755556) < 1e-6
    assert out["n_rows"] == 7 and out["n_frauds"] == 3


def test_average_precision_without_fraud_is_null(spark):
    df = spark.createDataFrame([(1, 0.5, 0), (1, 0.1, 0)], "g int, score double, fraud_flag int")
    assert E.average_precision(df, ["g"]).first()["ap"] is None


def test_blend_search_prefers_smallest_weight_on_tie(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.0, 0), (0.0, 0)]
    df = spark.createDataFrame([(75, s, s, y) for s, y in rows], "cut int, score_a double, score_b double, fraud_flag int")
    out = E.blend_weight_search(df).first()
    assert out["best_weight"] == 0.0 and abs(out["best_ap"] - 0.755556) < 1e-6


def test_final_tree_counts(spark):
    best = spark.createDataFrame([("a", 9), ("a", 120), ("a", 200), ("b", 9), ("b", 20), ("b", 30)],
                                 "learner string, best_trees int")
    got = {r["learner"]: r["trees"] for r in E.final_tree_counts(best).collect()}
    assert got == {"a": 156, "b": 50}


def test_patience_rule_ignores_late_gain(spark):
    curve = [(1, 0.1), (2, 0.3), (3, 0.3)] + [(t, 0.2) for t in range(4, 103)] + [(103, 0.9)]
    df = spark.createDataFrame([(75, "a", t, v) for t, v in curve], "cut int, learner string, trees int, stop_ap double")
    out = E.early_stop_from_curves(df, 100).first()
    assert out["best_trees"] == 2 and out["stop_ap"] == 0.3


def test_class_weight_of_one_fraud_in_five(spark):
    df = spark.createDataFrame([(1, i, int(i == 0)) for i in range(5)], "cut int, id int, fraud_flag int")
    w = {r["fraud_flag"]: r["weight"] for r in E.class_weights(df, ["cut"]).collect()}
    assert w == {1: 4.0, 0: 1.0}


def test_class_weights_reject_single_class(spark):
    df = spark.createDataFrame([(1, i, 0) for i in range(3)], "cut int, id int, fraud_flag int")
    with pytest.raises(ValueError):
        E.class_weights(df, ["cut"])
