"""Behavioural profiles of senders, receivers and sender-receiver pairs.

Each profile is one hash aggregation over the history H with conditional aggregates
(clean rows, risky rows, trailing windows), so one pass per key replaces a separate
group-by per statistic. Counts, sums, means and deviations are combined map-side before
the shuffle, which keeps hot accounts (the bill-payment hub, collectors, cash agents)
from overloading a task. Exact upper quartiles come from the range-sliced ranking in
`ranking`, and distinct counterparties from a pre-aggregated edge table.

Velocity windows end at the history's last period for every account (a snapshot), not
at each row's own period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.functions import exact, exact_sum, sample_std
from fraudscope.operators.ranking import exact_median, exact_percentile

O, D = "origin_account", "destination_account"


def _risk(cfg: RiskConfig) -> Column:
    return F.col("operation") == F.lit(cfg.risk_operation)


def fold_key(df: DataFrame) -> list[str]:
    """`["cut"]` if the rows are marked with the backtest fold they belong to: profiles are then kept apart by fold."""
    return ["cut"] if "cut" in df.columns else []


def last_period(h: DataFrame) -> Column:
    """The history's last period, as a scalar subquery evaluated once per plan; with folds, that of the row's fold."""
    if not fold_key(h):
        return h.agg(F.max("period")).scalar()
    last = h.groupBy("cut").agg(F.max("period").alias("last")).collect()    # as many rows as folds
    return F.element_at(F.create_map(*[F.lit(v) for r in last for v in (r["cut"], r["last"])]), F.col("cut"))


def _windowed(h: DataFrame, cfg: RiskConfig) -> DataFrame:
    """H with window-membership flags for the long, mid and short trailing windows."""
    p_max = last_period(h)
    return (h.withColumn("_risk", _risk(cfg))
            .withColumn("_w_long", F.col("period") >= p_max - (cfg.window_long - 1))
            .withColumn("_w_mid", F.col("period") >= p_max - (cfg.window_mid - 1))
            .withColumn("_w_short", F.col("period") >= p_max - (cfg.window_short - 1)))


def _stats(prefix: str, cond: Column | None, value: str, *, sums: bool = True,
           maximum: bool = False) -> list[Column]:
    c = F.col(value) if cond is None else F.when(cond, F.col(value))
    out = [F.count(c).alias(f"{prefix}_n"), F.avg(c).alias(f"{prefix}_mean"),
           sample_std(c, F.count(c)).alias(f"{prefix}_std")]
    if sums:
        out += [F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{prefix}_sum"),
                F.coalesce(F.sum(c * c), F.lit(0.0)).alias(f"{prefix}_sumsq"),
                *_exact_sums(prefix, c)]
    if maximum:
        out.append(F.max(c).alias(f"{prefix}_max"))
    return out


def _exact_sums(prefix: str, c: Column) -> list[Column]:
    """The sums again as decimals, from which leave-one-out takes a row's own share."""
    return [exact_sum(exact(c)).alias(f"_{prefix}_exact_sum"), exact_sum(exact(c) * exact(c)).alias(f"_{prefix}_exact_sumsq")]


def _rows(cond: Column, name: str) -> Column:
    return F.count(F.when(cond, F.lit(1))).alias(name)


def _count_if_value(cond: Column, value: str = "amount") -> Column:
    return F.count(F.when(cond, F.col(value)))


def _sum_if(cond: Column, value: str = "amount") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))


def _operation_bit(cfg: RiskConfig) -> Column:
    """A one-bit mask per operation code, so distinct operations are a bit count."""
    idx = F.array_position(F.array(*[F.lit(op) for op in cfg.operations]), F.col("operation"))
    return F.pow(F.lit(2), idx - 1).cast("long")


def origin_stats(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per sender: clean, all-operation, risky and trailing-window statistics.

    Row-presence counters (`_rows_*`) tell which profile an account belongs to: a profile
    of clean rows holds the senders with at least one clean row, even if every amount of
    them is NULL.
    """
    w = _windowed(h, cfg)
    risk, clean = F.col("_risk"), ~F.col("_risk")
    w_long, w_short = F.col("_w_long"), F.col("_w_short")
    clean_bal = F.when(clean, F.col("origin_balance_before"))
    aggs = [
        _rows(clean, "_rows_clean"), _rows(risk, "_rows_risk"),
        _rows(w_long, "_rows_long"), _rows(w_short & risk, "_rows_short_risk"),
        *_stats("orig_clean", clean, "amount", sums=False, maximum=True),
        F.avg(clean_bal).alias("orig_clean_bal_mean"),
        sample_std(clean_bal, F.count(clean_bal)).alias("orig_clean_bal_std"),
        *_stats("orig_all", None, "amount"),
        (F.max("period") - F.min("period")).cast("int").alias("orig_tenure"),
        *_stats("orig_op03", risk, "amount", maximum=True),
        F.count_distinct(F.when(risk, F.col("period"))).alias("orig_op03_active_periods"),
        _count_if_value(w_long).alias("orig_vel_n"),
        F.coalesce(F.bit_count(F.bit_or(F.when(w_long, _operation_bit(cfg)))), F.lit(0))
        .cast("long").alias("orig_vel_n_ops"),
        _sum_if(w_long).alias("orig_vel_amt_sum"),
        _count_if_value(w_long & risk).alias("orig_vel_op03_n"),
        _sum_if(w_long & risk).alias("orig_vel_op03_sum"),
        _count_if_value(w_short & risk).alias("orig_vel5_op03_n"),
    ]
    return w.groupBy(*fold_key(h), O).agg(*aggs)


def origin_upper_quartiles(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per sender, exact 75th percentiles of clean and of risky amounts (one ranking pass)."""
    fold = fold_key(h)
    keyed = h.select(*fold, O, _risk(cfg).alias("_risk"), "amount")
    q = exact_percentile(keyed, [*fold, O, "_risk"], "amount", 0.75, "_q75")
    return q.groupBy(*fold, O).agg(F.max(F.when(~F.col("_risk"), F.col("_q75"))).alias("orig_clean_q75"),
                            F.max(F.when(F.col("_risk"), F.col("_q75"))).alias("orig_op03_q75"))


def dest_stats(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per receiver: clean, all-operation, risky, trailing-window and label statistics."""
    w = _windowed(h, cfg)
    risk, clean = F.col("_risk"), ~F.col("_risk")
    w_long, w_mid, w_short = F.col("_w_long"), F.col("_w_mid"), F.col("_w_short")
    aggs = [
        _rows(clean, "_rows_clean"), _rows(risk, "_rows_risk"), _rows(w_long, "_rows_long"),
        _rows(w_mid, "_rows_mid"), _rows(w_short, "_rows_short"),
        *_stats("dest_clean", clean, "amount", sums=False),
        F.avg(F.when(clean, F.col("destination_balance_before"))).alias("dest_clean_bal_mean"),
        *_stats("dest_all", None, "amount"),
        *_stats("dest_all_bal", None, "destination_balance_before")[1:],
        *_stats("dest_op03", risk, "amount"),
        F.avg(F.when(risk, F.col("destination_balance_before"))).alias("dest_op03_bal_mean"),
        _count_if_value(w_long).alias("dest_vel_n"),
        _sum_if(w_long).alias("dest_vel_amt_sum"),
        _count_if_value(w_long & risk).alias("dest_vel_op03_n"),
        _sum_if(w_mid).alias("dest_vel10_amt_sum"),
        _count_if_value(w_mid & risk).alias("dest_vel10_op03_n"),
        _count_if_value(w_short).alias("dest_vel5_n"),
        _sum_if(w_short).alias("dest_vel5_amt_sum"),
        _count_if_value(w_short & risk).alias("dest_vel5_op03_n"),
        F.coalesce(F.sum(F.when(risk, F.col("fraud_flag"))), F.lit(0)).cast("long")
        .alias("dest_fraud_count_op03"),
        _rows(risk, "dest_fraud_n_op03"),
    ]
    return w.groupBy(*fold_key(h), D).agg(*aggs)


def edges(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Directed sender-receiver pairs with their risky-transfer statistics.

    One row per distinct pair: it serves both the pair profile and the distinct
    counterparty counts, so those need no `count(distinct)` over raw rows.
    """
    risk = _risk(cfg)
    return h.groupBy(*fold_key(h), O, D).agg(
        _rows(risk, "_rows_risk"),
        F.count(F.when(risk, F.col("amount"))).alias("pair_n"),
        F.avg(F.when(risk, F.col("amount"))).alias("pair_amt_mean"),
        sample_std(F.when(risk, F.col("amount")), F.count(F.when(risk, F.col("amount")))).alias("pair_amt_std"),
        _sum_if(risk).alias("pair_amt_sum"),
        F.coalesce(F.sum(F.when(risk, F.col("amount") * F.col("amount"))), F.lit(0.0)).alias("pair_amt_sumsq"),
        F.max(F.when(risk, F.col("amount"))).alias("pair_amt_max"),
        *_exact_sums("pair_amt", F.when(risk, F.col("amount"))),
    )


PAIR_COLUMNS = ["pair_n", "pair_amt_mean", "pair_amt_std", "pair_amt_sum", "pair_amt_sumsq", "pair_amt_max"]


def pair_profile(e: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Directed pairs with at least one risky transfer."""
    return e.where(F.col("_rows_risk") > 0).select(*fold_key(e), O, D, *PAIR_COLUMNS, *extra)


def origin_degree(e: DataFrame) -> DataFrame:
    return e.groupBy(*fold_key(e), O).agg(F.count(F.lit(1)).alias("orig_n_unique_dests"))


def dest_degree(e: DataFrame) -> DataFrame:
    return e.groupBy(*fold_key(e), D).agg(F.count(F.lit(1)).alias("dest_n_unique_origs"),
                            F.count(F.when(F.col("_rows_risk") > 0, F.lit(1))).alias("dest_n_unique_origs_op03"))


def counterparty_degree(e: DataFrame) -> DataFrame:
    """Distinct counterparties per (account, role)."""
    o = origin_degree(e).select(F.col(O).alias("account"), F.lit("origin").alias("role"),
                                F.col("orig_n_unique_dests").alias("n_counterparties"),
                                F.lit(None).cast("long").alias("n_counterparties_op03"))
    d = dest_degree(e).select(F.col(D).alias("account"), F.lit("destination").alias("role"),
                              F.col("dest_n_unique_origs").alias("n_counterparties"),
                              F.col("dest_n_unique_origs_op03").alias("n_counterparties_op03"))
    return o.unionByName(d)


def outflow_profile(o_stats: DataFrame) -> DataFrame:
    """What each sender sends onward, keyed as a receiver for joining to receivers."""
    return o_stats.select(*fold_key(o_stats), F.col(O).alias(D), F.col("orig_all_n").alias("dest_as_orig_n"),
                          F.col("orig_all_sum").alias("dest_as_orig_sum"))


def known_accounts(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every account per role with whether it has a non-risky row in that role."""
    clean = ~_risk(cfg)
    o = h.groupBy(O).agg(F.bool_or(clean).alias("has_clean")).select(
        F.col(O).alias("account"), F.lit("origin").alias("role"), "has_clean")
    d = h.groupBy(D).agg(F.bool_or(clean).alias("has_clean")).select(
        F.col(D).alias("account"), F.lit("destination").alias("role"), "has_clean")
    return o.unionByName(d)


def dest_label_counts(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per receiver of risky rows: the sum of their labels and their number."""
    return h.where(_risk(cfg)).groupBy(D).agg(
        F.sum("fraud_flag").cast("long").alias("dest_fraud_count_op03"),
        F.count(F.lit(1)).alias("dest_fraud_n_op03"))


def history_scalars(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Median amount, last period and the risky rows' fraud rate: one row, or one for each fold."""
    fold = fold_key(h)
    scalars = [F.max("period").alias("p_max"), F.avg(F.when(_risk(cfg), F.col("fraud_flag"))).cast("double").alias("prior")]
    if fold:
        base = h.groupBy(*fold).agg(*scalars).join(exact_median(h.select(*fold, "amount"), "amount", "med", fold), fold, "left")
    else:
        base = h.agg(*scalars).join(exact_median(h, "amount", "med"), how="left")
    return base.select(*fold, F.col("med").cast("double"), "p_max", "prior")


def fold_slices(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """H rows of each fold's fit slice (period below cut - stop_periods), tagged by cut."""
    cuts = F.explode(F.array(*[F.lit(c) for c in cfg.cuts])).alias("cut")
    tagged = h.select(cuts, "*")
    return tagged.where(F.col("period") < F.col("cut") - cfg.stop_periods)
