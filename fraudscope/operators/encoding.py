"""Leakage-controlled encodings: leave-one-out statistics and the smoothed receiver fraud rate.

When the rows being enriched are part of the history their profiles came from, each row
would see itself in its own statistics (and its own label in its receiver's fraud rate),
a view the later, unseen rows never get. Leave-one-out removes the row's contribution by
algebra on the joined count, sum and sum of squares: a projection, with no self-join and
no window over the (possibly huge) account group. Recent activity and distinct counterparties
lose the row in the same way, with the help of how often its pair and its operation occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.functions import exact, exact_sum, log1p
from fraudscope.operators import profiles as P
from fraudscope.session import stored

# (count, mean, deviation, name of the exact sums, own value)
LOO_FAMILIES = [(f"{family}_n", f"{family}_mean", f"{family}_std", family, "amount")
                for family in ("orig_all", "dest_all", "orig_op03", "dest_op03")]
LOO_FAMILIES.append(("pair_n", "pair_amt_mean", "pair_amt_std", "pair_amt", "amount"))


def loo_moments(n: Column, s: Column, q: Column, x: Column, fallback: Column) -> tuple[Column, Column, Column]:
    """Count, mean and sample deviation of a group without one of its values.

    `s` and `q` are the exact sums of the values and their squares, so a huge value leaves no error behind. With
    m = n - 1: count max(m, 0); mean (s - x) / m if m > 0 else the fallback; deviation
    sqrt(max((q - x² - m·mean²) / (m - 1), 0)) if m > 1 else 0. A NULL own value gives a NULL mean, and a NULL
    deviation when m > 1. The squares are taken around the mean rounded to cents, where they stay exact.
    """
    m, own = n - F.lit(1), exact(x)
    rest, squares = s - own, q - own * own
    mean = F.try_divide(rest.cast("double"), m)
    centre = mean.try_cast("decimal(16,2)")
    around = squares - centre * rest * 2 + centre * centre * m.cast("decimal(18,0)")
    off = mean - centre.cast("double")
    var = F.try_divide(around.cast("double") - m * off * off, m - 1)
    std = F.when(m > 1, F.when(var.isNotNull(), F.sqrt(F.greatest(var, F.lit(0.0))))).otherwise(F.lit(0.0))
    return F.greatest(m, F.lit(0)).cast("long"), F.when(m > 0, mean).otherwise(fallback).cast("double"), std.cast("double")


def leave_one_out(df: DataFrame, med: Column) -> DataFrame:
    """Replace the six families' count, mean and deviation by their leave-one-out values.

    Expects filled profile columns and the exact sums, which it drops. The receiver-balance family uses the receiver's
    opening balance, fallback 0, and the unadjusted amount count; its count is not replaced.
    Sums, maxima, quartiles, degrees and velocity keep the row, as they always did.
    """
    replaced: dict[str, Column] = {}
    for n, mean, std, sums, x in LOO_FAMILIES:
        c, mu, sd = loo_moments(F.col(n), F.col(f"_{sums}_exact_sum"), F.col(f"_{sums}_exact_sumsq"), F.col(x), med)
        replaced.update({n: c, mean: mu, std: sd})
    _, mu, sd = loo_moments(F.col("dest_all_n"), F.col("_dest_all_bal_exact_sum"), F.col("_dest_all_bal_exact_sumsq"),
                            F.col("destination_balance_before"), F.lit(0.0))
    replaced.update({"dest_all_bal_mean": mu, "dest_all_bal_std": sd})
    return df.select(*[replaced.get(c, F.col(c)).alias(c) for c in df.columns if "_exact_" not in c])


def exclude_own_label(df: DataFrame) -> DataFrame:
    """Remove the row's own label from its receiver's label counts."""
    return (df.withColumn("dest_fraud_count_op03", (F.col("dest_fraud_count_op03") - F.col("fraud_flag")).cast("long"))
            .withColumn("dest_fraud_n_op03", (F.col("dest_fraud_n_op03") - F.lit(1)).cast("long")))


def smoothed_rate(count: Column, n: Column, prior: Column, cfg: RiskConfig = DEFAULT) -> Column:
    """(count + k·prior) / (n + k): the receiver's fraud rate shrunk towards the prior."""
    k = F.lit(cfg.smoothing)
    return ((count + k * prior) / (n + k)).cast("double")


def fraud_rate_columns(prior: Column, cfg: RiskConfig = DEFAULT) -> list[Column]:
    count, n = F.col("dest_fraud_count_op03"), F.col("dest_fraud_n_op03")
    return [smoothed_rate(count, n, prior, cfg).alias("dest_fraud_rate_op03"),
            log1p(F.greatest(count, F.lit(0)).cast("double")).alias("dest_fraud_count_log")]


def activity_without_row(h: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Recent activity and counterparty counts of each risky transfer of `h`, as if that row were absent.

    Every count and sum loses the row if the row is part of it; windows still end at the last period of `h`. A
    distinct counterparty is lost if the row is the pair's only one, the operation if it is the sender's only one.
    """
    last = P.last_period(h)
    windows = {"20": cfg.window_long, "10": cfg.window_mid, "5": cfg.window_short}
    flagged = h.select("id", P.O, P.D, exact(F.col("amount")).alias("_x"), (F.col("operation") == cfg.risk_operation).alias("_risk"),
                       "operation", *[(F.col("period") > last - size).alias(f"_w{name}") for name, size in windows.items()])
    risk = F.col("_risk")

    def parts(window: str, side: str) -> dict[str, tuple[Column, Column]]:
        """What each column adds up and for which rows; names are those of the activity profiles."""
        inside, one, amount = F.col(f"_w{window}"), F.when(F.col("_x").isNotNull(), 1).otherwise(0), F.col("_x")
        name = f"{side}_vel{'' if window == '20' else window}"
        return {f"{name}_n": (inside, one), f"{name}_amt_sum": (inside, amount), f"{name}_op03_n": (inside & risk, one),
                f"{name}_op03_sum": (inside & risk, amount)}

    sender = {**parts("20", "orig"), "orig_vel5_op03_n": parts("5", "orig")["orig_vel5_op03_n"]}
    wanted = ("dest_vel_n", "dest_vel_amt_sum", "dest_vel_op03_n", "dest_vel10_amt_sum", "dest_vel10_op03_n", "dest_vel5_n",
              "dest_vel5_amt_sum", "dest_vel5_op03_n")
    receiver = {name: part for window in windows for name, part in parts(window, "dest").items() if name in wanted}

    def totals(columns: dict[str, tuple[Column, Column]]) -> list[Column]:
        return [exact_sum(F.when(cond, value)).alias(f"_all_{name}") for name, (cond, value) in columns.items()]

    recent_risk = F.col("_w20") & risk
    senders = flagged.groupBy(P.O).agg(
        *totals(sender), F.count_if(recent_risk).alias("_sender_risk"),
        F.count_distinct(F.when(F.col("_w20"), F.col("operation"))).alias("_ops"))
    receivers = flagged.groupBy(P.D).agg(*totals(receiver))
    pairs = stored(flagged.groupBy(P.O, P.D).agg(F.count(F.lit(1)).alias("_pair"), F.count_if(risk).alias("_pair_risk")), "pairs")
    out_degree = pairs.groupBy(P.O).agg(F.count(F.lit(1)).alias("_dests"))
    in_degree = pairs.groupBy(P.D).agg(F.count(F.lit(1)).alias("_origs"), F.count_if(F.col("_pair_risk") > 0).alias("_origs_risk"))
    rows = (flagged.where(risk).join(senders.join(out_degree, P.O), P.O).join(receivers.join(in_degree, P.D), P.D)
            .join(pairs, [P.O, P.D]))

    def without(total: str, lost: Column) -> Column:
        return F.col(total) - F.when(lost, 1).otherwise(0)

    left = {name: (F.col(f"_all_{name}") - F.coalesce(F.when(cond, value), F.lit(0))).cast("double" if name.endswith("sum") else "long")
            for name, (cond, value) in {**sender, **receiver}.items()}
    left |= {"orig_n_unique_dests": without("_dests", F.col("_pair") == 1),
             "dest_n_unique_origs": without("_origs", F.col("_pair") == 1),
             "dest_n_unique_origs_op03": without("_origs_risk", F.col("_pair_risk") == 1),
             "orig_vel_n_ops": without("_ops", F.col("_w20") & (F.col("_sender_risk") == 1))}
    order = ["orig_n_unique_dests", "dest_n_unique_origs", "dest_n_unique_origs_op03", "orig_vel_n", "orig_vel_n_ops",
             "orig_vel_amt_sum", "orig_vel_op03_n", "orig_vel_op03_sum", "orig_vel5_op03_n", *wanted]
    return rows.select("id", *[left[name].alias(name) for name in order])
