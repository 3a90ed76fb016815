"""Feature jobs: every transaction feature as built-in column expressions.

Families are lists of named expressions added in a few wide projections (row features,
profile features, then interactions, which read the first two), never one `withColumn`
per feature. `build_features` composes the whole pipeline: profile joins, cold-start
defaults, optional leave-one-out, fraud-rate encoding and the 149 model features.

Notation: a is amount; ob, oa the sender's balances before and after; db, da the
receiver's. L(x) = ln(1 + x); I(c) = 1 if c holds else 0; R(x, y, hi) = x / (y + eps)
clipped to [0, hi]; Z(x, p) = (x - p_mean) / (p_std + eps) clipped to [-5, 5].
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.functions import clip, div, flag, log1p, ratio, zscore
from fraudscope.operators import encoding
from fraudscope.operators.enrich import (PROFILE_COLUMNS, ProfileSnapshot, fill_cold_start, join_profiles,
                                         novelty_flags)

c = F.col


def _raw() -> tuple[Column, ...]:
    return (c("amount"), c("origin_balance_before"), c("origin_balance_after"),
            c("destination_balance_before"), c("destination_balance_after"))

RAW_FEATURES = ["amount", "origin_balance_before", "origin_balance_after",
                "destination_balance_before", "destination_balance_after"]


def balance_reconciliation(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    mismatch_orig = F.abs(ob - oa - a)
    return {"mismatch_orig": mismatch_orig,
            "mismatch_orig_log": log1p(mismatch_orig),
            "mismatch_dest": F.abs(da - db - a),
            "net_flow_norm": div((oa - ob) + (da - db), a + F.lit(cfg.eps))}


def balance_flags(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    return {"orig_neg_after": flag(oa < 0),
            "dest_zero_before": flag(db == 0),
            "orig_zero_after": flag(oa == 0),
            "dest_zero_after": flag(da < 1),
            "orig_drained": flag(oa < F.lit(0.01) * F.abs(ob) + F.lit(cfg.eps)),
            "dest_bal_decrease": flag(da < db),
            "exceeds_orig": flag(a > ob)}


def log_magnitudes(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    return {"amount_log": log1p(a),
            "orig_bal_log": (F.signum(ob) * log1p(F.abs(ob))),
            "dest_bal_log": log1p(F.abs(db))}


def balance_ratios(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    return {"amt_ratio_orig": ratio(a, F.abs(ob), 10.0, cfg.eps),
            "amt_ratio_dest": ratio(a, F.abs(db), 10.0, cfg.eps),
            "balance_ratio": clip(div(db, F.abs(ob) + F.lit(cfg.eps)), -10.0, 10.0)}


def row_features(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    """Features of the transaction alone: no history needed."""
    return {**balance_reconciliation(cfg), **balance_flags(cfg), **log_magnitudes(cfg), **balance_ratios(cfg)}


def profile_zscores(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    e = cfg.eps
    return {"amt_z_clean_orig": zscore(a, c("orig_clean_mean"), c("orig_clean_std"), e),
            "amt_z_all_orig": zscore(a, c("orig_all_mean"), c("orig_all_std"), e),
            "amt_z_all_dest": zscore(a, c("dest_all_mean"), c("dest_all_std"), e),
            "amt_z_op03_orig": zscore(a, c("orig_op03_mean"), c("orig_op03_std"), e),
            "bal_z_clean_orig": zscore(ob, c("orig_clean_bal_mean"), c("orig_clean_bal_std"), e)}


def profile_exceedance(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    return {"amt_pct_clean_max": ratio(a, c("orig_clean_max"), 5.0, cfg.eps),
            "amt_pct_op03_max": ratio(a, c("orig_op03_max"), 5.0, cfg.eps),
            "amt_vs_q75_clean": flag(a > c("orig_clean_q75")),
            "amt_vs_q75_op03": flag(a > c("orig_op03_q75"))}


def activity_volume(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    return {"orig_vol_clean_log": log1p(c("orig_clean_n")),
            "dest_vol_clean_log": log1p(c("dest_clean_n")),
            "orig_vol_op03_log": log1p(c("orig_op03_n")),
            "dest_vol_op03_log": log1p(c("dest_op03_n")),
            "orig_tenure_log": log1p(c("orig_tenure")),
            "orig_net_log": log1p(c("orig_n_unique_dests")),
            "dest_net_log": log1p(c("dest_n_unique_origs"))}


def pair_anomaly(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    a, ob, oa, db, da = _raw()
    return {"pair_is_new": flag(c("pair_n") == 0),
            "pair_amt_z": zscore(a, c("pair_amt_mean"), c("pair_amt_std"), cfg.eps),
            "pair_exceeds_max": flag(a > c("pair_amt_max"))}


def recent_activity(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    return {"orig_vel_op03_log": log1p(c("orig_vel_op03_n")),
            "dest_vel_op03_log": log1p(c("dest_vel_op03_n")),
            "orig_vel_ratio": ratio(c("orig_vel_op03_n"), c("orig_op03_n"), 1.0, cfg.eps),
            "dest_vel_ratio": ratio(c("dest_vel_op03_n"), c("dest_op03_n"), 1.0, cfg.eps),
            "orig_vel_active": flag(c("orig_vel_op03_n") > 0),
            "dest_vel_active": flag(c("dest_vel_op03_n") > 0),
            "orig_vel_amt_log": log1p(c("orig_vel_amt_sum"))}


def burst_acceleration(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    k = cfg.long_over_short
    return {"orig_vel5_op03_log": log1p(c("orig_vel5_op03_n")),
            "dest_vel5_amt_log": log1p(c("dest_vel5_amt_sum")),
            "dest_vel5_op03_log": log1p(c("dest_vel5_op03_n")),
            "orig_burst_accel": ratio(c("orig_vel5_op03_n"), c("orig_vel_op03_n") / k, 10.0, cfg.eps),
            "dest_burst_accel": ratio(c("dest_vel5_op03_n"), c("dest_vel_op03_n") / k, 10.0, cfg.eps),
            "dest_recv_accel": ratio(c("dest_vel5_amt_sum"), c("dest_vel_amt_sum") / k, 10.0, cfg.eps)}


def activity_density(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    per_period = ratio(c("orig_op03_n"), c("orig_op03_active_periods"), 20.0, cfg.eps)
    return {"orig_op03_per_period": per_period,
            "orig_op03_burst_ratio": ratio(c("orig_vel5_op03_n"), per_period, 10.0, cfg.eps)}


def mule_signals(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    sends = log1p(c("dest_as_orig_n"))
    return {"dest_as_orig_log": sends,
            "dest_mule_ratio": ratio(c("dest_as_orig_n"), c("dest_as_orig_n") + c("dest_all_n"), 1.0, cfg.eps),
            "dest_as_orig_sum_log": log1p(c("dest_as_orig_sum")),
            "dest_relay_score": clip(sends * log1p(c("dest_op03_n")), 0.0, 25.0)}


def collector_signals(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    return {"dest_origs_op03_log": log1p(c("dest_n_unique_origs_op03")),
            "dest_avg_op03_per_orig": ratio(c("dest_op03_n"), c("dest_n_unique_origs_op03"), 20.0, cfg.eps)}


def inflow_acceleration(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    return {"dest_vel10_amt_log": log1p(c("dest_vel10_amt_sum")),
            "dest_vel10_op03_log": log1p(c("dest_vel10_op03_n")),
            "dest_accel_10_20": ratio(c("dest_vel10_amt_sum"), c("dest_vel_amt_sum") / cfg.long_over_mid, 4.0, cfg.eps),
            "dest_accel_5_10": ratio(c("dest_vel5_amt_sum"), c("dest_vel10_amt_sum") / cfg.mid_over_short, 4.0, cfg.eps)}


def risk_interactions(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    """Products of drain, novelty, burst and mule signals; reads the other families' columns."""
    big_share = flag(c("amt_ratio_orig") > 0.5)
    return {"drain_to_new": (c("orig_drained") * c("dest_is_new")),
            "drain_to_newpair": (c("orig_drained") * c("pair_is_new")),
            "high_ratio_newdest": (big_share * c("dest_is_new")),
            "exceed_and_newpair": (c("pair_exceeds_max") * c("pair_is_new")),
            "bal_z_x_ratio": clip(c("bal_z_clean_orig") * c("amt_ratio_orig"), -10.0, 10.0),
            "vel_x_drain": (c("orig_vel_op03_n") * c("orig_drained")).cast("long"),
            "new_dest_vel_burst": (c("dest_is_new") * c("orig_vel_op03_log")),
            "large_to_mule": (big_share * c("dest_mule_ratio")),
            "burst_drain": (c("orig_vel5_op03_n") * c("orig_drained")).cast("long"),
            "new_dest_burst5": (c("dest_is_new") * c("orig_vel5_op03_log"))}


def profile_features(cfg: RiskConfig = DEFAULT) -> dict[str, Column]:
    """Features read from filled (and possibly leave-one-out) profile columns."""
    return {**profile_zscores(cfg), **profile_exceedance(cfg), **activity_volume(cfg), **pair_anomaly(cfg),
            **recent_activity(cfg), **burst_acceleration(cfg), **activity_density(cfg), **mule_signals(cfg),
            **collector_signals(cfg), **inflow_acceleration(cfg)}


def named(family: dict[str, Column]) -> list[Column]:
    """A family's expressions, each under its feature name."""
    return [expr.alias(name) for name, expr in family.items()]


NOVELTY_FEATURES = ["orig_is_new", "dest_is_new", "orig_no_clean_hist", "dest_no_clean_hist"]
RATE_FEATURES = ["dest_fraud_rate_op03", "dest_fraud_count_log"]


@cache
def derived_features() -> list[str]:
    """Names of the 77 derived features, in model order."""
    return (list(row_features()) + NOVELTY_FEATURES + RATE_FEATURES + list(profile_features())
            + list(risk_interactions()))


@cache
def feature_columns() -> list[str]:
    """The model's 149 inputs: raw amounts and balances, profile columns, derived features."""
    return RAW_FEATURES + PROFILE_COLUMNS + derived_features()


def _scalar(snap: ProfileSnapshot, name: str) -> Column:
    """A scalar of the history, or of the fold that a row belongs to; there are few folds."""
    rows = snap.scalars.collect()
    if "cut" not in snap.scalars.columns:
        return F.lit(rows[0][name]).cast("double")
    return F.element_at(F.create_map(*[F.lit(v) for r in rows for v in (r["cut"], r[name])]), c("cut")).cast("double")


def enriched_targets(targets: DataFrame, snap: ProfileSnapshot, loo: bool = False,
                     cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Targets with filled profiles, novelty flags and the fraud-rate encoding.

    With `loo`, the targets are rows of the history the snapshot was built from: each row's
    own contribution is removed from its count, mean and deviation families and its own
    label from its receiver's fraud counts.
    """
    med, prior = (_scalar(snap, name) for name in ("med", "prior"))
    filled = fill_cold_start(join_profiles(targets, snap, exact=loo), med)
    filled = filled.select("*", *novelty_flags())
    if loo:
        filled = encoding.exclude_own_label(encoding.leave_one_out(filled, med))
    return filled.select("*", *encoding.fraud_rate_columns(prior, cfg))


def build_features(targets: DataFrame, snap: ProfileSnapshot, loo: bool = False,
                   cfg: RiskConfig = DEFAULT, keep: list[str] | None = None) -> DataFrame:
    """The full feature row of every target: keys, the label if present, 149 features."""
    df = enriched_targets(targets, snap, loo, cfg)    # features follow the joins, which then have fewer columns to move
    df = df.select("*", *named(row_features(cfg)), *named(profile_features(cfg)))
    df = df.select("*", *named(risk_interactions(cfg)))
    keys = keep or ["id", "period", "operation", "origin_account", "destination_account"]
    label = ["fraud_flag"] if "fraud_flag" in targets.columns else []
    return df.select(*keys, *label, *feature_columns())
