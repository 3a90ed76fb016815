"""Attaching history profiles to transactions, cold-start defaults and novelty flags.

A profile snapshot is four tables computed once from the history: senders, receivers
(with what each receiver itself sends), directed pairs, and one row of scalars. Targets
are enriched with three many-to-one left joins, one per key, which keep the target row
count. The join sides are never collected: Spark broadcasts a profile only when its
measured size is under the broadcast threshold, and the skew-join rule of adaptive
execution splits the target partitions of hot receivers such as collectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators import profiles as P
from fraudscope.session import stored

O, D = P.O, P.D

# Sender columns, grouped by the profile they come from and its row-presence counter.
ORIGIN_FAMILIES = [
    ("_rows_clean", ["orig_clean_n", "orig_clean_mean", "orig_clean_std", "orig_clean_max",
                     "orig_clean_q75", "orig_clean_bal_mean", "orig_clean_bal_std"]),
    (None, ["orig_all_n", "orig_all_mean", "orig_all_std", "orig_all_sum", "orig_all_sumsq",
            "orig_tenure", "orig_n_unique_dests"]),
    ("_rows_risk", ["orig_op03_n", "orig_op03_mean", "orig_op03_std", "orig_op03_sum",
                    "orig_op03_sumsq", "orig_op03_max", "orig_op03_q75", "orig_op03_active_periods"]),
    ("_rows_long", ["orig_vel_n", "orig_vel_n_ops", "orig_vel_amt_sum", "orig_vel_op03_n",
                    "orig_vel_op03_sum"]),
    ("_rows_short_risk", ["orig_vel5_op03_n"]),
]
# Receiver columns, likewise; the outflow family is present when the receiver has sent.
DEST_FAMILIES = [
    ("_rows_clean", ["dest_clean_n", "dest_clean_mean", "dest_clean_std", "dest_clean_bal_mean"]),
    ("_is_receiver", ["dest_all_n", "dest_all_mean", "dest_all_std", "dest_all_sum", "dest_all_sumsq",
                      "dest_all_bal_mean", "dest_all_bal_std", "dest_all_bal_sum", "dest_all_bal_sumsq",
                      "dest_n_unique_origs", "dest_n_unique_origs_op03"]),
    ("_rows_risk", ["dest_op03_n", "dest_op03_mean", "dest_op03_std", "dest_op03_sum",
                    "dest_op03_sumsq", "dest_op03_bal_mean"]),
    ("_is_sender", ["dest_as_orig_n", "dest_as_orig_sum"]),
    ("_rows_long", ["dest_vel_n", "dest_vel_amt_sum", "dest_vel_op03_n"]),
    ("_rows_mid", ["dest_vel10_amt_sum", "dest_vel10_op03_n"]),
    ("_rows_short", ["dest_vel5_n", "dest_vel5_amt_sum", "dest_vel5_op03_n"]),
    ("_rows_risk", ["dest_fraud_count_op03", "dest_fraud_n_op03"]),
]
ORIGIN_COLUMNS = [c for _, cols in ORIGIN_FAMILIES for c in cols]
DEST_COLUMNS = [c for _, cols in DEST_FAMILIES for c in cols]
PAIR_COLUMNS = P.PAIR_COLUMNS
PROFILE_COLUMNS = ORIGIN_COLUMNS + DEST_COLUMNS + PAIR_COLUMNS

# Exact sums behind the leave-one-out families, by the table that holds them.
EXACT_ORIGIN, EXACT_DEST, EXACT_PAIR = (
    tuple(f"_{family}_exact_{part}" for family in families for part in ("sum", "sumsq"))
    for families in (("orig_all", "orig_op03"), ("dest_all", "dest_op03", "dest_all_bal"), ("pair_amt",)))

# Cold-start defaults: these take the history's median amount, every other profile column 0.
MEDIAN_DEFAULTS = ["orig_clean_mean", "orig_clean_max", "orig_clean_q75", "dest_clean_mean",
                   "orig_all_mean", "dest_all_mean", "orig_op03_mean", "dest_op03_mean", "pair_amt_mean"]

# Column order of the sender, receiver and pair enrichment outputs.
ENRICH_ORIGIN_ORDER = ["orig_clean_n", "orig_clean_mean", "orig_clean_std", "orig_clean_max", "orig_clean_q75",
                       "orig_clean_bal_mean", "orig_clean_bal_std", "orig_all_n", "orig_all_mean", "orig_all_std",
                       "orig_all_sum", "orig_all_sumsq", "orig_tenure", "orig_n_unique_dests", "orig_op03_n",
                       "orig_op03_mean", "orig_op03_std", "orig_op03_sum", "orig_op03_sumsq", "orig_op03_max",
                       "orig_op03_q75", "orig_op03_active_periods", "orig_vel_n", "orig_vel_n_ops",
                       "orig_vel_amt_sum", "orig_vel_op03_n", "orig_vel_op03_sum", "orig_vel5_op03_n"]
ENRICH_DEST_ORDER = ["dest_clean_n", "dest_clean_mean", "dest_clean_std", "dest_clean_bal_mean", "dest_all_n",
                     "dest_all_mean", "dest_all_std", "dest_all_sum", "dest_all_sumsq", "dest_all_bal_mean",
                     "dest_all_bal_std", "dest_all_bal_sum", "dest_all_bal_sumsq", "dest_n_unique_origs",
                     "dest_n_unique_origs_op03", "dest_op03_n", "dest_op03_mean", "dest_op03_std", "dest_op03_sum",
                     "dest_op03_sumsq", "dest_op03_bal_mean", "dest_as_orig_n", "dest_as_orig_sum", "dest_vel_n",
                     "dest_vel_amt_sum", "dest_vel_op03_n", "dest_vel10_amt_sum", "dest_vel10_op03_n",
                     "dest_vel5_n", "dest_vel5_amt_sum", "dest_vel5_op03_n", "dest_fraud_count_op03",
                     "dest_fraud_n_op03"]


@dataclass
class ProfileSnapshot:
    """The history's profiles: one table per key plus one row of scalars.

    If the history was marked with backtest folds (`cut`), every table holds all folds' profiles side by side.
    """

    origin: DataFrame      # keyed by origin_account
    receiver: DataFrame    # keyed by destination_account
    pair: DataFrame        # keyed by (origin_account, destination_account)
    scalars: DataFrame     # one row: med, p_max, prior


def origin_table(h: DataFrame, e: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every sender of H with all sender columns and presence counters."""
    stats = P.origin_stats(h, cfg)
    q75 = P.origin_upper_quartiles(h, cfg)
    key = [*P.fold_key(h), O]
    return stats.join(P.origin_degree(e), key, "left").join(q75, key, "left")


def receiver_table(h: DataFrame, e: DataFrame, o_stats: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every account that received or sent in H, with receiver columns and its outflow.

    Full outer join: an account that has only ever sent still has an outflow, and is
    still a new receiver.
    """
    key = [*P.fold_key(h), D]
    recv = (P.dest_stats(h, cfg).join(P.dest_degree(e), key, "left")
            .withColumn("_is_receiver", F.lit(1)))
    out = P.outflow_profile(o_stats).withColumn("_is_sender", F.lit(1))
    return recv.join(out, key, "full")


def build_snapshot(h: DataFrame, cfg: RiskConfig = DEFAULT) -> ProfileSnapshot:
    """The profiles of the history `h`, each computed once and stored; pass a stored `h`, it is read several times."""
    e = stored(P.edges(h, cfg), "pairs")
    origin = stored(origin_table(h, e, cfg), "senders")
    receiver = stored(receiver_table(h, e, origin, cfg), "receivers")
    return ProfileSnapshot(origin, receiver, P.pair_profile(e, EXACT_PAIR), stored(P.history_scalars(h, cfg), "scalars"))


def join_profiles(targets: DataFrame, snap: ProfileSnapshot, exact: bool = False) -> DataFrame:
    """Targets with raw profile columns (NULL where a profile has no row) and markers, and `exact` sums if asked."""
    more = (EXACT_ORIGIN, EXACT_DEST, EXACT_PAIR) if exact else ((), (), ())
    fold = P.fold_key(snap.origin)
    origin = snap.origin.select(
        *fold, O, F.lit(1).alias("_origin_seen"),
        *[F.col(m).alias(f"_o{m}") for m in {m for m, _ in ORIGIN_FAMILIES if m}],
        *ORIGIN_COLUMNS, *more[0])
    receiver = snap.receiver.select(
        *fold, D, *[F.col(m).alias(f"_d{m}") for m in {m for m, _ in DEST_FAMILIES if m}], *DEST_COLUMNS,
        *more[1])
    pair = snap.pair.select(*fold, O, D, F.lit(1).alias("_pair_seen"), *PAIR_COLUMNS, *more[2])
    # The widest profiles come last, so that no later join has to move them again.
    joined = (targets.join(pair, [*fold, O, D], "left").join(origin, [*fold, O], "left")
              .join(receiver, [*fold, D], "left"))
    cols = []
    for marker, names in ORIGIN_FAMILIES:
        seen = F.col("_origin_seen").isNotNull() if marker is None else F.coalesce(F.col(f"_o{marker}"), F.lit(0)) > 0
        cols += [F.when(seen, F.col(c)).alias(c) for c in names]
    for marker, names in DEST_FAMILIES:
        seen = F.coalesce(F.col(f"_d{marker}"), F.lit(0)) > 0
        cols += [F.when(seen, F.col(c)).alias(c) for c in names]
    cols += [F.col(c) for c in PAIR_COLUMNS]
    markers = [
        F.col("_origin_seen").isNotNull().alias("_sender_known"),
        (F.coalesce(F.col("_o_rows_clean"), F.lit(0)) > 0).alias("_sender_has_clean"),
        (F.coalesce(F.col("_d_is_receiver"), F.lit(0)) > 0).alias("_receiver_known"),
        (F.coalesce(F.col("_d_rows_clean"), F.lit(0)) > 0).alias("_receiver_has_clean"),
        (F.coalesce(F.col("_d_is_sender"), F.lit(0)) > 0).alias("_receiver_sends"),
        F.col("_pair_seen").isNotNull().alias("_pair_known"),
    ]
    return joined.select(*targets.columns, *cols, *markers, *(c for names in more for c in names))


def fill_cold_start(joined: DataFrame, med: Column) -> DataFrame:
    """Replace missing profile values: the nine typical-amount columns get `med`, the rest 0."""
    filled = []
    for c in PROFILE_COLUMNS:
        default = med if c in MEDIAN_DEFAULTS else F.lit(0)
        filled.append(F.coalesce(F.col(c), default).alias(c))
    others = [c for c in joined.columns if c not in PROFILE_COLUMNS]
    return joined.select(*others, *filled)


def novelty_flags() -> list[Column]:
    """Role-aware novelty: a sender never seen sending, a receiver never seen receiving."""
    return [
        F.when(F.col("_sender_known"), 0).otherwise(1).alias("orig_is_new"),
        F.when(F.col("_receiver_known"), 0).otherwise(1).alias("dest_is_new"),
        F.when(F.col("_sender_has_clean"), 0).otherwise(1).alias("orig_no_clean_hist"),
        F.when(F.col("_receiver_has_clean"), 0).otherwise(1).alias("dest_no_clean_hist"),
    ]


SNAPSHOT_TABLES = ("origin", "receiver", "pair", "scalars")


def store_snapshot(snap: ProfileSnapshot, path: str) -> dict[str, str]:
    """Write each profile table of a snapshot as parquet under `path`, replacing old copies.

    Profiles are written by their key's hash partitioning as Spark produced them; each
    table is a separate write, so a lost executor only redoes the tasks of that write.
    """
    written = {}
    for name in SNAPSHOT_TABLES:
        target = f"{path.rstrip('/')}/{name}"
        getattr(snap, name).write.mode("overwrite").parquet(target)
        written[name] = target
    return written


def load_snapshot(spark, path: str) -> ProfileSnapshot:
    """A snapshot read back from `store_snapshot`'s tables, for enriching later batches."""
    return ProfileSnapshot(*(spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in SNAPSHOT_TABLES))
