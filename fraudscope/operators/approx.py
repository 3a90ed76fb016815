"""Approximate statistics for very large ledgers, each with a stated error bound.

All are single aggregations with bounded, mergeable buffers: quantile sketches
(`percentile_approx`), HyperLogLog (`hll_sketch_agg`) and a fixed-width score
histogram. Partial buffers are combined map-side, so a hot group costs one sketch, never
its rows, and nothing needs a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators.profiles import D, O, _risk


def _accuracy(rank_error: float) -> int:
    """Sketch accuracy whose rank error (1 / accuracy of the count) stays well under the bound."""
    return max(100, int(math.ceil(10.0 / rank_error)))


def approx_median(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """An amount of H whose rank is within the configured share of the middle."""
    acc = _accuracy(cfg.approx_rank_error)
    return h.agg(F.percentile_approx("amount", 0.5, acc).cast("double").alias("med_approx"))


def approx_origin_q75(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per sender with a clean row, a clean amount near the upper quartile (NULL without amounts)."""
    acc = _accuracy(cfg.approx_rank_error)
    clean = ~_risk(cfg)
    return (h.groupBy(O).agg(F.count(F.when(clean, 1)).alias("_rows"),
                             F.percentile_approx(F.when(clean, F.col("amount")), 0.75, acc).alias("q"))
            .where(F.col("_rows") > 0)
            .select(O, F.col("q").cast("double").alias("orig_clean_q75_approx")))


def approx_counterparty_degree(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Distinct counterparties per (account, role) from HyperLogLog sketches, which stay small for small groups."""
    # 2^k registers give a relative error of about 1.04 / sqrt(2^k).
    k = min(21, max(4, math.ceil(2 * math.log2(1.04 / cfg.approx_distinct_rsd))))

    def distinct(account):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(account, k)), F.lit(0))

    o = h.groupBy(O).agg(distinct(D).alias("n")).select(
        F.col(O).alias("account"), F.lit("origin").alias("role"), F.col("n").cast("long").alias("n_counterparties_approx"),
        F.lit(None).cast("long").alias("n_counterparties_op03_approx"))
    d = h.groupBy(D).agg(distinct(O).alias("n"),
                         distinct(F.when(_risk(cfg), F.col(O))).alias("n3")).select(
        F.col(D).alias("account"), F.lit("destination").alias("role"),
        F.col("n").cast("long").alias("n_counterparties_approx"),
        F.col("n3").cast("long").alias("n_counterparties_op03_approx"))
    return o.unionByName(d)


def approx_average_precision(scored: DataFrame, group_cols: list[str], buckets: int, score_col: str = "score",
                             label_col: str = "fraud_flag") -> DataFrame:
    """Average precision from a fixed-width histogram of scores in [0, 1].

    Each group is reduced to at most `buckets` + 1 rows (counts and frauds per bucket), so
    the running totals run over a table whose size does not grow with the data. Scores
    in one bucket share one threshold, which bounds the error by the bucket width.
    """
    b = F.floor(F.least(F.greatest(F.col(score_col), F.lit(0.0)), F.lit(1.0)) * buckets).cast("long")
    hist = scored.groupBy(*group_cols, b.alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label_col).cast("long")).alias("_tp"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group_cols)
    run = (hist.withColumn("_cn", F.sum("_n").over(w)).withColumn("_ctp", F.sum("_tp").over(w))
           .withColumn("_p", F.sum("_tp").over(total)))
    term = F.try_divide(F.col("_tp").cast("double"), F.col("_p")) * (F.col("_ctp") / F.col("_cn"))
    out = run.groupBy(*group_cols).agg(F.sum("_n").alias("n_rows"), F.sum("_tp").alias("n_frauds"),
                                       F.sum(term).alias("_ap"))
    return out.select(*group_cols, F.col("n_rows").cast("long"), F.col("n_frauds").cast("long"),
                      F.when(F.col("n_frauds") > 0, F.col("_ap")).cast("double").alias("ap_approx"))
