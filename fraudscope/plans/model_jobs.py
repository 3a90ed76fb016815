"""Model jobs: per-fold learners with early stopping, the temporal backtest and final scoring.

For each cut the profiles come from the fit slice only (periods below cut - 15): fit rows
get leave-one-out features, stop and validation rows do not. Learners train on the risky
fit rows, stop on the risky stop rows and score the risky validation rows; every other
validation row scores 0. Fitted folds are kept for the session, so the jobs that read the
same backtest (learners, early stopping, feature ranking, summary) fit it once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from statistics import median

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators import boosting
from fraudscope.operators import evaluation as E
from fraudscope.operators import features as X
from fraudscope.operators import models as M
from fraudscope.operators import profiles as P
from fraudscope.operators import publish as U
from fraudscope.operators.enrich import ProfileSnapshot, build_snapshot
from fraudscope.plans import score_jobs
from fraudscope.plans.context import LedgerData
from fraudscope.operators.ranking import exact_column_percentiles
from fraudscope.operators.trees import Tree
from fraudscope.session import output_path, stored, table_version
from fraudscope.sources import ledger, schemas


def fold_feature_rows(data: LedgerData, cuts: tuple[int, ...] | None = None) -> DataFrame:
    """The 149 features of every risky history row in each fold: cut, id, role, fraud_flag, weight, features.

    All folds' profiles come from one pass over the history, in which a row counts for each fold whose fit slice
    holds it. Rows to fit on get leave-one-out features and their class weights.
    """
    cfg = replace(data.cfg, cuts=cuts or data.cfg.cuts)
    history = data.stored_history
    snap = build_snapshot(P.fold_slices(history, cfg), cfg)
    rows = E.fold_roles(history.where(ledger.risk_flag(cfg)), cfg)
    keep = ["cut", "id", "role", "weight"]
    fit = X.build_features(E.class_weights(rows.where("role = 'fit'"), ["cut"]), snap, loo=True, cfg=cfg, keep=keep)
    later = rows.where("role != 'fit'").withColumn("weight", F.lit(1.0))
    return fit.unionByName(X.build_features(later, snap, cfg=cfg, keep=keep))


def fold_features(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """Every fold's feature rows, stored as a table for training jobs; `features` has them in order of their names.

    A rerun replaces the table.
    """
    path = path or output_path(spark, "fold_features", folder)
    names = sorted(X.feature_columns())
    rows = fold_feature_rows(LedgerData(spark, folder, cfg)).select(
        "cut", "id", "role", "fraud_flag", F.array(*[F.col(n).cast("double") for n in names]).alias("features"))
    rows.write.mode("overwrite").partitionBy("cut", "role").parquet(path, compression="zstd")
    return spark.read.parquet(path).select(F.col("cut").cast("int"), "id", "role", "fraud_flag", "features")


def fold_feature_drift(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Mean, quartiles and missing share of each feature on a fold's fit rows and on its validation rows.

    The feature rows are stored once. Of their values, only those near a quartile are ranked.
    """
    names = sorted(X.feature_columns())
    rows = stored(fold_feature_rows(LedgerData(spark, folder, cfg)).where("role != 'stop'").select(
        "cut", "role", *[F.col(n).cast("double") for n in names]), "features")
    key = ["cut", "role", "at"]
    quartiles = exact_column_percentiles(rows, key[:2], names, {"q25": 0.25, "median": 0.5, "q75": 0.75})
    stats = rows.groupBy(*key[:2]).agg(
        F.array(*map(F.avg, names)).alias("mean"), F.array(*[F.avg(F.col(n).isNull().cast("int")) for n in names]).alias("missing"))
    stats = stats.select(*key[:2], F.posexplode(F.arrays_zip("mean", "missing")).alias("at", "own")).select(*key, "own.*")
    sides = stats.join(quartiles, key, "left")
    wanted = [F.max(F.when(F.col("role") == role, F.col(c))).alias(f"{side}_{c}")
              for role, side in (("fit", "fit"), ("validate", "valid")) for c in ("mean", "q25", "median", "q75", "missing")]
    return sides.groupBy("cut", "at").agg(*wanted).withColumn(
        "feature", F.element_at(F.array(*map(F.lit, names)), F.col("at") + 1)).select(
        F.col("cut").cast("int"), "feature", *[f"{side}_{c}" for side in ("fit", "valid")
                                               for c in ("mean", "q25", "median", "q75", "missing")])


class Fold:
    """One cut of the backtest: its numeric matrices, and its learners as they are asked for."""

    def __init__(self, cut: int, history: DataFrame, matrix: DataFrame, cfg: RiskConfig) -> None:
        self.cut, self.cfg = cut, cfg
        own = matrix.where(F.col("cut") == cut)
        self.train, self.stop, self.valid_risky = (own.where(F.col("role") == role) for role in ("fit", "stop", "validate"))
        self.valid = history.where(F.col("period") >= cut).select("id", "fraud_flag")
        self.learners: dict[str, M.Stopped] = {}

    def fit(self, names: tuple[str, ...]) -> None:
        """Fit those of the learners that aren't fitted yet, side by side."""
        missing = tuple(name for name in names if name not in self.learners)
        if missing:
            self.learners |= M.early_stopped_fit(self.train, self.stop, X.feature_columns(), missing,
                                                 self.cfg.backtest_seed, self.cfg)

    def scores(self, rows: DataFrame, names: tuple[str, ...] = M.LEARNERS) -> DataFrame:
        """(id, fraud_flag, p_a, p_b) of rows of one of the fold's matrices, for the learners `names`."""
        models = {f"p_{name}": self.learners[name].best for name in names}
        return boosting.score(rows, X.feature_columns(), models, ["id", "fraud_flag"])


_FOLDS: dict = {}


def _matrix(df: DataFrame, cfg: RiskConfig, keep: tuple[str, ...] = ("id", "fraud_flag")) -> DataFrame:
    """The learners' numeric input, stored: boosting and scoring read it without redoing the feature joins."""
    return stored(df.select(*keep, *M.to_matrix_columns(X.feature_columns(), cfg)), "matrix")


def _training_matrix(rows: DataFrame, snap: ProfileSnapshot, cfg: RiskConfig) -> DataFrame:
    """Leave-one-out features of labelled risky rows with their class weights."""
    weighted = E.class_weights(rows.withColumn("_g", F.lit(0)), ["_g"]).drop("_g")
    features = X.build_features(weighted, snap, loo=True, cfg=cfg, keep=["id", "weight"])
    return _matrix(features, cfg, ("id", "fraud_flag", "weight"))


def fitted_folds(data: LedgerData, learners: tuple[str, ...] = M.LEARNERS,
                 cuts: tuple[int, ...] | None = None) -> list[Fold]:
    """The folds of `cuts` (default: all) with these learners fitted.

    Kept for the session as long as the ledger's file stays the same, so later jobs fit only what is missing.
    """
    version = table_version(data.spark, data.path("ledger_train"))
    keys = [(id(data.spark), data.folder, version, data.cfg, cut) for cut in cuts or data.cfg.cuts]
    missing = [key for key in keys if key not in _FOLDS]
    if missing:
        rows = fold_feature_rows(data, tuple(key[-1] for key in missing))
        matrix = _matrix(rows, data.cfg, ("cut", "role", "id", "fraud_flag", "weight"))
        _FOLDS.update({key: Fold(key[-1], data.stored_history, matrix, data.cfg) for key in missing})

    def fold(key: tuple) -> Fold:
        _FOLDS[key].fit(learners)
        return _FOLDS[key]

    with ThreadPoolExecutor(data.cfg.parallel_fits) as pool:    # the folds' short Spark jobs overlap
        return [done.result() for done in [pool.submit(inheritable_thread_target(data.spark)(fold), key) for key in keys]]


def fit_booster(spark: SparkSession, folder: str, cfg: RiskConfig, name: str) -> DataFrame:
    parts = [f.scores(f.valid_risky, (name,)).select(F.lit(f.cut).cast("int").alias("cut"), "id", F.col(f"p_{name}").alias("p"))
             for f in fitted_folds(LedgerData(spark, folder, cfg), (name,))]
    return reduce(DataFrame.unionByName, parts)


def fit_booster_a(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Learner a per fold, early-stopped, scoring the fold's risky validation rows."""
    return fit_booster(spark, folder, cfg, "a")


def fit_booster_b(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Learner b per fold, early-stopped, scoring the fold's risky validation rows."""
    return fit_booster(spark, folder, cfg, "b")


def early_stop(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each learner's tree count per fold, chosen on the fold's stop window."""
    rows = [(f.cut, name, f.learners[name].best_trees, f.learners[name].stop_ap)
            for f in fitted_folds(LedgerData(spark, folder, cfg)) for name in M.LEARNERS]
    return spark.createDataFrame(rows, "cut int, learner string, best_trees int, stop_ap double")


def stop_curve_log(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT, path: str | None = None) -> DataFrame:
    """The stop-window AP after each number of trees, from this run's early stopping, stored as a table.

    A rerun replaces the table. It has the columns of a logged curve table, so jobs that read one can read it.
    """
    rows = [(f.cut, name, trees, ap) for f in fitted_folds(LedgerData(spark, folder, cfg)) for name in M.LEARNERS
            for trees, ap in enumerate(f.learners[name].curve, 1)]
    path = path or output_path(spark, "stop_curve_log", folder)
    spark.createDataFrame(rows, schemas.STOP_CURVES).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.STOP_CURVES).parquet(path)


def top_features(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT, k: int = 20) -> DataFrame:
    """The k features learner a splits on most often, in the last fold's early-stopped model."""
    last, = fitted_folds(LedgerData(spark, folder, cfg), ("a",), cfg.cuts[-1:])
    counts = boosting.split_counts(last.learners["a"].best, X.feature_columns())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    rows = [(i + 1, name, int(n)) for i, (name, n) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance bigint")


def _fold_validation_scores(f: Fold) -> DataFrame:
    scored = f.valid.join(f.scores(f.valid_risky).drop("fraud_flag"), "id", "left")
    return scored.select(F.lit(f.cut).alias("cut"), "id", "fraud_flag",
                         F.coalesce(F.col("p_a"), F.lit(0.0)).alias("score_a"),
                         F.coalesce(F.col("p_b"), F.lit(0.0)).alias("score_b"))


def temporal_backtest(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per cut: row counts, each learner's and the best blend's AP, blend weight, tree counts."""
    folds = fitted_folds(LedgerData(spark, folder, cfg))
    scored = stored(reduce(DataFrame.unionByName, map(_fold_validation_scores, folds)), "fold-scores")
    ap = {(r["cut"], r["learner"]): r for r in E.average_precision(E.learner_scores(scored), ["cut", "learner"]).collect()}
    blend = {r["cut"]: r for r in E.blend_weight_search(scored, cfg).collect()}
    rows = [(f.cut, f.train.count(), f.stop.count(), ap[f.cut, "a"]["n_rows"], ap[f.cut, "a"]["n_frauds"],
             ap[f.cut, "a"]["ap"], ap[f.cut, "b"]["ap"], blend[f.cut]["best_weight"], blend[f.cut]["best_ap"],
             f.learners["a"].best_trees, f.learners["b"].best_trees) for f in folds]
    return spark.createDataFrame(rows, "cut int, fit_rows bigint, stop_rows bigint, valid_rows bigint, "
                                       "valid_frauds bigint, ap_a double, ap_b double, best_weight double, "
                                       "ap_blend double, best_trees_a int, best_trees_b int")


def overfit_check(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per fold and learner, average precision on the rows it was trained on against that on later rows.

    Both sides hold risky transfers only. A wide gap means that the learner remembers rows and doesn't generalise.
    """
    sides = [f.scores(rows).select(F.lit(f.cut).alias("cut"), F.lit(side).alias("side"), "fraud_flag",
                                   F.col("p_a").alias("score_a"), F.col("p_b").alias("score_b"))
             for f in fitted_folds(LedgerData(spark, folder, cfg)) for side, rows in (("fit", f.train), ("valid", f.valid_risky))]
    long = reduce(DataFrame.unionByName, sides).select("cut", "side", "fraud_flag", F.expr(
        "stack(2, 'a', score_a, 'b', score_b) as (learner, score)"))
    ap = E.average_precision(long, ["cut", "learner", "side"])
    pick = [F.max(F.when(F.col("side") == side, F.col(c))).alias(name)
            for side in ("fit", "valid") for c, name in (("n_rows", f"{side}_rows"), ("n_frauds", f"{side}_frauds"), ("ap", f"ap_{side}"))]
    return ap.groupBy("cut", "learner").agg(*pick).select(
        F.col("cut").cast("int"), "learner", "fit_rows", "fit_frauds", "valid_rows", "valid_frauds", "ap_fit", "ap_valid",
        (F.col("ap_fit") - F.col("ap_valid")).alias("gap"))


def final_settings(backtest: DataFrame, cfg: RiskConfig = DEFAULT) -> dict:
    """Mean AP, mean weight and final tree counts from per-fold backtest rows."""
    rows = backtest.collect()
    med = {n: median(r[f"best_trees_{n}"] for r in rows) for n in M.LEARNERS}
    return {"mean_ap": sum(r["ap_blend"] for r in rows) / len(rows),
            "mean_weight": sum(r["best_weight"] for r in rows) / len(rows),
            "trees_a": max(cfg.min_final_trees, math.floor(cfg.tree_scale * med["a"])),
            "trees_b": max(cfg.min_final_trees, math.floor(cfg.tree_scale * med["b"]))}


def _final_matrices(data: LedgerData):
    cfg = data.cfg
    snap = data.snapshot
    train = _training_matrix(data.stored_history.where(ledger.risk_flag(cfg)), snap, cfg)
    test = _matrix(X.build_features(data.targets, snap, cfg=cfg).withColumn("fraud_flag", F.lit(None).cast("int")), cfg)
    return train, test


def fit_seeds(train: DataFrame, trees: dict[str, int], seeds: dict[str, tuple[int, ...]],
              cfg: RiskConfig = DEFAULT) -> dict[str, list[Tree]]:
    """One model per learner and seed, named like `a_42`, all grown side by side on the same matrix."""
    members = [(name, seed) for name in M.LEARNERS for seed in seeds.get(name, ())]
    booster = boosting.Booster(train, X.feature_columns(), [M.growth(*member) for member in members], cfg.learning_rate)
    booster.grow([trees[name] for name, _ in members])
    booster.close()
    return {f"{name}_{seed}": own for (name, seed), own in zip(members, booster.trees)}


def blended(rows: DataFrame, models: dict[str, list[Tree]], w: float, keep: list[str]) -> DataFrame:
    """`keep`, p_a, p_b and p: each learner averaged over its seeds, then blended w·a + (1 - w)·b."""
    scored = boosting.score(rows, X.feature_columns(), models, keep)
    mean = {name: reduce(lambda x, y: x + y, own) / len(own) for name in M.LEARNERS
            if (own := [F.col(m) for m in models if m.startswith(f"{name}_")])}
    means = scored.select(*keep, *[value.alias(f"p_{name}") for name, value in mean.items()])
    return means.select("*", (F.lit(w) * F.col("p_a") + F.lit(1.0 - w) * F.col("p_b")).alias("p"))


def seed_scores(data: LedgerData, trees_a: int, trees_b: int, w: float) -> DataFrame:
    """(id, p_a, p_b, p) of the unlabelled risky transfers, from learners fitted on the whole history."""
    train, test = _final_matrices(data)
    seeds = {"a": data.cfg.seeds_a, "b": data.cfg.seeds_b}
    return blended(test, fit_seeds(train, {"a": trees_a, "b": trees_b}, seeds, data.cfg), w, ["id"])


def store_scorer(data: LedgerData, path: str) -> None:
    """Fit the blended scorer on the whole history, with this run's backtest settings, and store it under `path`."""
    settings = final_settings(temporal_backtest(data.spark, data.folder, data.cfg), data.cfg)
    train = _training_matrix(data.stored_history.where(ledger.risk_flag(data.cfg)), data.snapshot, data.cfg)
    models = fit_seeds(train, {name: settings[f"trees_{name}"] for name in M.LEARNERS},
                       {"a": data.cfg.seeds_a, "b": data.cfg.seeds_b}, data.cfg)
    boosting.save_models(data.spark, models, f"{path}/trees")
    data.spark.createDataFrame([(settings["mean_weight"],)], "weight double").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/blend")


def stored_scorer(data: LedgerData, path: str) -> Callable[[DataFrame], DataFrame]:
    """The scorer stored under `path`: from feature rows to (id, p)."""
    models = boosting.load_models(data.spark, f"{path}/trees")
    weight = data.spark.read.parquet(f"{path}/blend").head()["weight"]

    def score(features: DataFrame) -> DataFrame:
        matrix = features.select("id", *M.to_matrix_columns(X.feature_columns(), data.cfg))
        return blended(matrix, models, weight, ["id"]).select("id", "p")

    return score


def _table_settings(data: LedgerData) -> dict:
    summary = score_jobs.backtest_summary(data.spark, data.folder, data.cfg).first()
    return summary.asDict()


def predict_risk(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Learner a trained on the whole history (trees from the logged backtest), scoring new risky rows."""
    data = LedgerData(spark, folder, cfg)
    settings = _table_settings(data)
    train, test = _final_matrices(data)
    models = fit_seeds(train, {"a": int(settings["trees_a"])}, {"a": (cfg.backtest_seed,)}, cfg)
    return boosting.score(test, X.feature_columns(), models, ["id"]).toDF("id", "p")


def seed_ensemble(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Both learners averaged over their seeds and blended with the logged backtest's weight."""
    data = LedgerData(spark, folder, cfg)
    s = _table_settings(data)
    return seed_scores(data, int(s["trees_a"]), int(s["trees_b"]), float(s["mean_weight"]))


def score_new_transactions(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT,
                           path: str | None = None) -> DataFrame:
    """Refit on all history with settings from this run's backtest; publish if the gate passes.

    Every unlabelled row gets a score (the blend for risky rows, 0 otherwise). The CSV is
    written only when the backtest mean AP reaches the bar and every check passes; the
    previous output is left untouched otherwise.
    """
    data = LedgerData(spark, folder, cfg)
    settings = final_settings(temporal_backtest(spark, folder, cfg), cfg)
    blended = seed_scores(data, settings["trees_a"], settings["trees_b"], settings["mean_weight"])
    scores = (data.test.select("id", "operation").join(blended.select("id", "p"), "id", "left")
              .select("id", F.when(ledger.risk_flag(cfg), F.coalesce(F.col("p"), F.lit(0.0)))
                      .otherwise(F.lit(0.0)).alias("_t")))
    scores = scores.select("id", F.least(F.greatest(F.col("_t"), F.lit(0.0)), F.lit(1.0)).cast("double")
                           .alias("target")).checkpoint(eager=True)
    checks = U.violations(U.validate_scores(scores, data.template))
    if settings["mean_ap"] >= cfg.gate_bar and not any(checks.values()):
        U.write_scores_csv(scores, path or output_path(spark, "score_new_transactions", folder))
    return scores
