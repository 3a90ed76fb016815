"""Jobs over learner scores and score files: evaluation, blending, gating and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators import encoding
from fraudscope.operators import approx as A
from fraudscope.operators import evaluation as E
from fraudscope.operators import profiles as P
from fraudscope.operators import publish as U
from fraudscope.plans.context import LedgerData
from fraudscope.session import output_path
from fraudscope.sources import ledger

D = P.D


def _scored_validation(data: LedgerData) -> DataFrame:
    return E.attach_fold_scores(E.validation_rows(data.history, data.cfg), data.fold_scores)


def average_precision(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """AP of each learner per fold over all validation rows, unscored rows tied at 0."""
    data = LedgerData(spark, folder, cfg)
    long = E.learner_scores(_scored_validation(data))
    return E.average_precision(long, ["cut", "learner"]).select(
        F.col("cut").cast("int"), "learner", "n_rows", "n_frauds", "ap")


def scatter_scores(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Learner a's fold scores put back among all validation rows, 0 for the rest."""
    data = LedgerData(spark, folder, cfg)
    return E.scatter_scores(_scored_validation(data)).select(
        F.col("cut").cast("int"), "id", "fraud_flag", "target")


def blend_weight_search(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    return E.blend_weight_search(_scored_validation(data), cfg).select(
        F.col("cut").cast("int"), "best_weight", "best_ap")


def early_stop_from_curves(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    return E.early_stop_from_curves(data.stop_curves, cfg.patience).select(
        F.col("cut").cast("int"), "learner", "best_trees", "stop_ap")


def _summary(data: LedgerData) -> DataFrame:
    blend = E.blend_weight_search(_scored_validation(data), data.cfg)
    best = E.early_stop_from_curves(data.stop_curves, data.cfg.patience)
    return E.backtest_summary(blend, best, data.cfg)


def backtest_summary(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Mean AP and weight over the folds, and each learner's final tree count."""
    return _summary(LedgerData(spark, folder, cfg))


def blend_scores(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Both learners' fold scores blended with the backtest's mean weight."""
    data = LedgerData(spark, folder, cfg)
    w = _summary(data).select("mean_weight").scalar()
    scores = data.fold_scores
    return scores.select(F.col("cut").cast("int"), "id",
                         (w * F.col("score_a") + (F.lit(1.0) - w) * F.col("score_b")).cast("double").alias("p"))


def quality_gate(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Whether the backtest's mean AP reaches the publication bar."""
    data = LedgerData(spark, folder, cfg)
    blend = E.blend_weight_search(_scored_validation(data), cfg)
    mean_ap = blend.agg(F.avg("best_ap").alias("mean_ap"))
    return E.quality_gate(mean_ap, cfg.gate_bar)


def gate_noise(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """How much the score behind the gate varies by chance: its jackknife error over the validation periods."""
    found = E.ap_without_periods(_scored_validation(LedgerData(spark, folder, cfg)), cfg)
    without, k = F.when(F.col("period").isNotNull(), F.col("mean_ap")), F.count("period")
    return found.agg(F.max(F.when(F.col("period").isNull(), F.col("mean_ap"))).alias("mean_ap"),
                     F.when(k >= 2, F.sqrt((k - 1) * F.var_pop(without))).alias("std_error"), k.alias("n_periods"),
                     F.min(without).alias("lowest_ap"), F.max(without).alias("highest_ap"))


def score_summary(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    return E.score_summary(data.fold_scores).select(
        F.col("cut").cast("int"), "learner", "n_scored", "mean_score", "max_score", "share_above_half")


def validate_scores(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every check of the draft score file against the expected-id template."""
    data = LedgerData(spark, folder, cfg)
    return U.validate_scores(data.draft, data.template)


def scored_operation_counts(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    return U.scored_operation_counts(data.draft, data.test_raw)


def receiver_rate_scores(data: LedgerData) -> DataFrame:
    """Every unlabelled row scored by its receiver's smoothed fraud rate; 0 off the risky type."""
    h, cfg = data.history, data.cfg
    counts = P.dest_label_counts(h, cfg)
    prior = data.risk_history.agg(F.avg("fraud_flag")).scalar()
    joined = data.test.select("id", "operation", D).join(counts, D, "left")
    rate = encoding.smoothed_rate(F.coalesce(F.col("dest_fraud_count_op03"), F.lit(0)),
                                  F.coalesce(F.col("dest_fraud_n_op03"), F.lit(0)), prior, cfg)
    target = F.when(ledger.risk_flag(cfg), rate).otherwise(F.lit(0.0)).cast("double")
    return joined.select("id", target.alias("target"))


def score_by_receiver_rate(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Model-free scores of every unlabelled row, checked and published as CSV."""
    data = LedgerData(spark, folder, cfg)
    return U.publish_checked(receiver_rate_scores(data), data.template,
                             output_path(spark, "score_by_receiver_rate", folder))


def write_scores_csv(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Write the receiver-rate scores as headed CSV and return the file read back."""
    data = LedgerData(spark, folder, cfg)
    path = output_path(spark, "write_scores_csv", folder)
    U.write_scores_csv(receiver_rate_scores(data), path)
    return U.read_scores_csv(spark, path)


def preview_scores(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT, n: int = 6) -> DataFrame:
    """The first rows of the receiver-rate score output, by id."""
    return receiver_rate_scores(LedgerData(spark, folder, cfg)).orderBy("id").limit(n)


def gated_publish(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT,
                  path: str | None = None) -> DataFrame:
    """Publish the draft score file only if the backtest gate and every check pass.

    The gate and the checks are decided before any write; otherwise the previous output
    at `path` stays untouched.
    """
    data = LedgerData(spark, folder, cfg)
    blend = E.blend_weight_search(_scored_validation(data), cfg)
    mean_ap = blend.agg(F.avg("best_ap").alias("mean_ap")).first()["mean_ap"]
    passed = mean_ap is not None and mean_ap >= cfg.gate_bar
    checks = U.violations(U.validate_scores(data.draft, data.template))
    valid = not any(checks.values())
    published = passed and valid
    if published:
        U.write_scores_csv(data.draft, path or output_path(spark, "gated_publish", folder))
    return spark.createDataFrame([(mean_ap, passed, valid, published)],
                                 "mean_ap double, passed_gate boolean, draft_valid boolean, published boolean")


def fold_receiver_rate(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each fold's risky validation rows scored by receiver rates known at the fit slice's end."""
    data = LedgerData(spark, folder, cfg)
    rated = _fold_rates(data)
    return rated.where(ledger.risk_flag(cfg)).select(
        F.col("cut").cast("int"), "id", "fraud_flag", "dest_fraud_n_op03", "dest_fraud_rate_op03")


def _fold_rates(data: LedgerData) -> DataFrame:
    """Validation rows of every cut with the receiver rate from that cut's fit slice."""
    cfg = data.cfg
    fit = P.fold_slices(data.risk_history, cfg)
    counts = fit.groupBy("cut", D).agg(F.sum("fraud_flag").alias("_c"), F.count(F.lit(1)).alias("_n"))
    priors = fit.groupBy("cut").agg(F.avg("fraud_flag").alias("_prior"))
    valid = (E.fold_roles(data.history.select("id", "period", "operation", D, "fraud_flag"), cfg)
             .where(F.col("role") == "validate"))
    joined = valid.join(F.broadcast(priors), "cut").join(counts, ["cut", D], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    rate = encoding.smoothed_rate(F.coalesce(F.col("_c"), F.lit(0)), n, F.col("_prior"), cfg)
    return joined.select("cut", "id", "operation", "fraud_flag", n.alias("dest_fraud_n_op03"),
                         rate.alias("dest_fraud_rate_op03"))


def fold_receiver_rate_ap(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Backtest of the model-free receiver-rate score: AP per fold over all validation rows."""
    data = LedgerData(spark, folder, cfg)
    rated = _fold_rates(data)
    scored = rated.select("cut", "fraud_flag", F.when(ledger.risk_flag(cfg), F.col("dest_fraud_rate_op03"))
                          .otherwise(F.lit(0.0)).alias("score"))
    ap = E.average_precision(scored, ["cut"])
    return ap.select(F.col("cut").cast("int"), F.col("n_rows").alias("valid_rows"),
                     F.col("n_frauds").alias("valid_frauds"), "ap")


def approx_average_precision(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each fold's learner AP from score histograms, within 0.005 of the exact value."""
    data = LedgerData(spark, folder, cfg)
    long = E.learner_scores(_scored_validation(data))
    return A.approx_average_precision(long, ["cut", "learner"], cfg.approx_ap_buckets).select(
        F.col("cut").cast("int"), "learner", "n_rows", "n_frauds", "ap_approx")
