"""Backtest evaluation: folds, class weights, average precision, blending and early stopping.

Average precision is computed exactly and distributed: rows are first reduced to one row
per distinct (group, score) with its row and fraud counts, then running totals in
descending score order come from the range-sliced `prefix_sums`. Equal scores form one
threshold, which matters because every unscored validation row is tied at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.functions import clip
from fraudscope.operators.ranking import prefix_sums
from fraudscope.session import stored


def _cuts(cfg: RiskConfig) -> Column:
    return F.explode(F.array(*[F.lit(c) for c in cfg.cuts])).alias("cut")


def fold_roles(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every history row once per cut with its role: fit, stop or validate."""
    role = (F.when(F.col("period") < F.col("cut") - cfg.stop_periods, F.lit("fit"))
            .when(F.col("period") < F.col("cut"), F.lit("stop"))
            .otherwise(F.lit("validate")))
    return h.select(_cuts(cfg), "*").withColumn("role", role)


def validation_rows(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """(cut, id, operation, fraud_flag) for every history row with period >= cut."""
    return (h.select(_cuts(cfg), "id", "period", "operation", "fraud_flag")
            .where(F.col("period") >= F.col("cut")))


def class_weights(fit: DataFrame, group_cols: list[str]) -> DataFrame:
    """Frauds weigh (1 - r) / r, where r is the group's fraud rate; honest rows weigh 1.

    Raises when a group has no fraud or no honest row, since no weight balances it.
    """
    rates = fit.groupBy(*group_cols).agg(F.avg("fraud_flag").alias("_r"))
    bad = rates.where((F.col("_r") <= 0) | (F.col("_r") >= 1)).limit(1).collect()
    if bad:
        raise ValueError(f"a fit set has a single class: {bad[0].asDict()}")
    weight = F.when(F.col("fraud_flag") == 1, (1 - F.col("_r")) / F.col("_r")).otherwise(F.lit(1.0))
    return fit.join(F.broadcast(rates), group_cols).withColumn("weight", weight.cast("double")).drop("_r")


def average_precision(scored: DataFrame, group_cols: list[str], score_col: str = "score",
                      label_col: str = "fraud_flag") -> DataFrame:
    """Step-wise average precision per group: sum over thresholds of recall gain × precision.

    Thresholds are the distinct scores from high to low; at threshold t, precision is the
    share of frauds among rows scoring at least t. NULL when a group has no fraud.
    Returns group columns, n_rows, n_frauds and ap.
    """
    per_score = (scored.groupBy(*group_cols, score_col)
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label_col).cast("long")).alias("_tp")))
    ranked = prefix_sums(per_score, group_cols, [score_col], ["_n", "_tp"], descending=True)
    at_or_above_n = F.col("_n_before") + F.col("_n")
    at_or_above_tp = F.col("_tp_before") + F.col("_tp")
    term = F.try_divide(F.col("_tp").cast("double"), F.col("_tp_total")) * (at_or_above_tp / at_or_above_n)
    out = ranked.groupBy(*group_cols).agg(F.sum("_n").alias("n_rows"), F.sum("_tp").alias("n_frauds"),
                                          F.sum(term).alias("_ap"))
    return out.select(*group_cols, F.col("n_rows").cast("long"), F.col("n_frauds").cast("long"),
                      F.when(F.col("n_frauds") > 0, F.least(F.col("_ap"), F.lit(1.0))).cast("double").alias("ap"))


def attach_fold_scores(valid: DataFrame, fold_scores: DataFrame) -> DataFrame:
    """Validation rows with both learners' scores; rows without a score get 0.

    Scores of ids outside a cut's validation rows are ignored.
    """
    scores = fold_scores.select("cut", "id", "score_a", "score_b").dropDuplicates(["cut", "id"])
    joined = valid.join(scores, ["cut", "id"], "left")
    return (joined.withColumn("score_a", F.coalesce(F.col("score_a"), F.lit(0.0)))
            .withColumn("score_b", F.coalesce(F.col("score_b"), F.lit(0.0))))


def learner_scores(with_scores: DataFrame) -> DataFrame:
    """One row per (cut, learner, validation row), learner 'a' or 'b'."""
    return with_scores.select("cut", "fraud_flag", F.explode(F.array(
        F.struct(F.lit("a").alias("learner"), F.col("score_a").alias("score")),
        F.struct(F.lit("b").alias("learner"), F.col("score_b").alias("score")))).alias("_s")
    ).select("cut", "_s.learner", "_s.score", "fraud_flag")


def scatter_scores(with_scores: DataFrame, score_col: str = "score_a") -> DataFrame:
    """Each validation row's score clipped to [0, 1], 0 where it has none."""
    return with_scores.select("cut", "id", "fraud_flag",
                              clip(F.col(score_col), 0.0, 1.0).cast("double").alias("target"))


def blend_weight_search(with_scores: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per cut, the blend weight of learner a with the highest AP (smallest weight on a tie).

    If no weight reaches an AP above 0, the weight is 0.5 and the AP 0.
    """
    grid = F.explode(F.array(*[F.lit(float(w)) for w in cfg.blend_grid])).alias("w")
    blended = (with_scores.select("cut", "fraud_flag", "score_a", "score_b", grid)
               .withColumn("score", F.col("w") * F.col("score_a") + (F.lit(1.0) - F.col("w")) * F.col("score_b")))
    ap = average_precision(blended, ["cut", "w"])
    best = Window.partitionBy("cut").orderBy(F.col("ap").desc_nulls_last(), F.col("w").asc())
    top = ap.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1)
    found = F.coalesce(F.col("ap"), F.lit(0.0)) > 0
    return top.select("cut", F.when(found, F.col("w")).otherwise(F.lit(0.5)).cast("double").alias("best_weight"),
                      F.when(found, F.col("ap")).otherwise(F.lit(0.0)).cast("double").alias("best_ap"))


def ap_without_periods(with_scores: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The mean over cuts of the best blend's AP with one period's rows absent: (period, mean_ap).

    One row for each period among the first cut's validation rows, and one with a NULL period for all rows.
    Only thresholds with frauds add to AP. For each of those and each period, the period's own rows and frauds at
    or above the threshold come from running sums and are taken off the totals. So the work grows with rows plus
    frauds times periods. Scores less than 1e-9 apart count as equal.
    """
    grid = F.explode(F.array(*[F.lit(float(w)) for w in cfg.blend_grid])).alias("w")
    score = F.round(F.col("w") * F.col("score_a") + (F.lit(1.0) - F.col("w")) * F.col("score_b"), 9).alias("score")
    own = with_scores.select("cut", "period", "fraud_flag", "score_a", "score_b", grid).select(
        "cut", "w", "period", score, "fraud_flag").groupBy("cut", "w", "period", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("fraud_flag").cast("long")).alias("tp"))
    own = stored(own, "periods")
    every = prefix_sums(own.groupBy("cut", "w", "score").agg(F.sum("n").alias("n"), F.sum("tp").alias("tp")),
                        ["cut", "w"], ["score"], ["n", "tp"], descending=True).where("tp > 0").select(
        "cut", "w", "score", F.col("tp").alias("all_tp"), (F.col("n_before") + F.col("n")).alias("all_n_above"),
        (F.col("tp_before") + F.col("tp")).alias("all_tp_above"), F.col("tp_total").alias("all_tp_total"))
    every = stored(every, "thresholds")
    # No row has period -1: taking it away leaves the AP of all rows.
    periods = own.where(F.col("cut") == min(cfg.cuts)).select("period").distinct().unionByName(
        own.sparkSession.createDataFrame([(-1,)], "period int"))
    marks = every.select("cut", "w", "score").join(F.broadcast(periods)).select(
        "cut", "w", "period", "score", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("tp"))
    running = prefix_sums(own.unionByName(marks).groupBy("cut", "w", "period", "score").agg(F.sum("n").alias("n"), F.sum("tp").alias("tp")),
                          ["cut", "w", "period"], ["score"], ["n", "tp"], descending=True)
    rest = every.join(running, ["cut", "w", "score"])
    above = F.try_divide(F.col("all_tp_above") - F.col("tp_before") - F.col("tp"), F.col("all_n_above") - F.col("n_before") - F.col("n"))
    gained = F.try_divide(F.col("all_tp") - F.col("tp"), F.col("all_tp_total") - F.col("tp_total"))
    ap = rest.groupBy("cut", "w", "period").agg(F.coalesce(F.sum(gained * above), F.lit(0.0)).alias("ap"))
    best = ap.groupBy("cut", "period").agg(F.max("ap").alias("ap")).groupBy("period").agg(
        (F.sum("ap") / len(cfg.cuts)).alias("mean_ap"))
    return periods.join(best, "period", "left").select(
        F.when(F.col("period") >= 0, F.col("period")).alias("period"), F.coalesce("mean_ap", F.lit(0.0)).alias("mean_ap"))


def early_stop_from_curves(curves: DataFrame, patience: int = 100,
                           group_cols: tuple[str, ...] = ("cut", "learner")) -> DataFrame:
    """Tree count chosen from a stop-window AP curve with the patience rule.

    Scanning counts upwards, the best so far is the latest count whose AP is strictly above
    every earlier one; the scan ends at the first count `patience` or more above the best
    so far, or at the last count. A curve has at most the tree cap's number of rows, so a
    window per curve is bounded.
    """
    g = list(group_cols)
    by_trees = Window.partitionBy(*g).orderBy("trees")
    earlier = by_trees.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_trees.rowsBetween(Window.unboundedPreceding, 0)
    record = F.max("stop_ap").over(earlier)
    marked = curves.withColumn("_record", record.isNull() | (F.col("stop_ap") > record))
    marked = marked.withColumn("_best", F.max(F.when(F.col("_record"), F.col("trees"))).over(so_far))
    marked = marked.withColumn("_ends", (F.col("trees") - F.col("_best") >= patience)
                               | (F.col("trees") == F.max("trees").over(Window.partitionBy(*g))))
    end = marked.where(F.col("_ends")).groupBy(*g).agg(F.min("trees").alias("_end"))
    chosen = (marked.join(end, g).where(F.col("trees") == F.col("_end"))
              .select(*g, F.col("_best").alias("best_trees")))
    values = curves.select(*g, F.col("trees").alias("best_trees"), "stop_ap")
    return chosen.join(values, [*g, "best_trees"]).select(*g, F.col("best_trees").cast("int"), "stop_ap")


def final_tree_counts(best: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per learner: max(min_final_trees, floor(tree_scale × median best count over folds))."""
    med = best.groupBy("learner").agg(F.median("best_trees").alias("_med"))
    trees = F.greatest(F.lit(cfg.min_final_trees), F.floor(F.lit(cfg.tree_scale) * F.col("_med")).cast("int"))
    return med.select("learner", trees.cast("int").alias("trees"))


def backtest_summary(blend: DataFrame, best_trees: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """One row: mean AP and mean weight over cuts, and each learner's final tree count."""
    means = blend.agg(F.avg("best_ap").alias("mean_ap"), F.avg("best_weight").alias("mean_weight"))
    counts = final_tree_counts(best_trees, cfg).agg(
        F.max(F.when(F.col("learner") == "a", F.col("trees"))).alias("trees_a"),
        F.max(F.when(F.col("learner") == "b", F.col("trees"))).alias("trees_b"))
    return means.crossJoin(counts).select(F.col("mean_ap").cast("double"), F.col("mean_weight").cast("double"),
                                          F.col("trees_a").cast("int"), F.col("trees_b").cast("int"))


def score_summary(fold_scores: DataFrame) -> DataFrame:
    """Per (cut, learner): number scored, mean and maximum score, share above one half."""
    long = fold_scores.select("cut", F.explode(F.array(
        F.struct(F.lit("a").alias("learner"), F.col("score_a").alias("score")),
        F.struct(F.lit("b").alias("learner"), F.col("score_b").alias("score")))).alias("_s")
    ).select("cut", "_s.learner", "_s.score")
    return long.groupBy("cut", "learner").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
        F.avg(F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)).alias("share_above_half"))


def quality_gate(mean_ap: DataFrame, bar: float) -> DataFrame:
    """One row: mean_ap, bar and whether the run may publish (mean_ap >= bar)."""
    return mean_ap.select(F.col("mean_ap").cast("double"), F.lit(float(bar)).alias("bar"),
                          F.coalesce(F.col("mean_ap") >= F.lit(float(bar)), F.lit(False)).alias("publish"))
