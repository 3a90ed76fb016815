"""Jobs that enrich transactions with history profiles and derive their features.

"Targets" are the unlabelled transfers of the risky operation; the leave-one-out jobs use
the history's own risky rows instead, with each row removed from its own statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators import encoding
from fraudscope.operators import enrich as J
from fraudscope.operators import features as X
from fraudscope.operators import profiles as P
from fraudscope.operators.models import to_matrix_columns
from fraudscope.plans.context import LedgerData
from fraudscope.sources import ledger

O, D = P.O, P.D


def _rate_of_targets(targets: DataFrame, h: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Targets with their receiver's label counts (0 when unseen) and the smoothed rate."""
    counts = P.dest_label_counts(h, cfg)
    prior = h.where(ledger.risk_flag(cfg)).agg(F.avg("fraud_flag")).scalar()
    joined = (targets.join(counts, D, "left")
              .withColumn("dest_fraud_count_op03", F.coalesce(F.col("dest_fraud_count_op03"), F.lit(0)).cast("long"))
              .withColumn("dest_fraud_n_op03", F.coalesce(F.col("dest_fraud_n_op03"), F.lit(0)).cast("long")))
    return joined.select("*", *encoding.fraud_rate_columns(prior, cfg))


def receiver_fraud_rate(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each new risky transfer's receiver fraud rate, shrunk towards the history's rate."""
    data = LedgerData(spark, folder, cfg)
    return _rate_of_targets(data.targets, data.history, cfg).select(
        "id", "dest_fraud_count_op03", "dest_fraud_n_op03", "dest_fraud_rate_op03", "dest_fraud_count_log")


def receiver_fraud_rate_loo(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each history risky transfer's receiver rate without its own label."""
    data = LedgerData(spark, folder, cfg)
    h = data.history
    counts = P.dest_label_counts(h, cfg)
    prior = data.risk_history.agg(F.avg("fraud_flag")).scalar()
    rows = encoding.exclude_own_label(data.risk_history.select("id", D, "fraud_flag").join(counts, D, "left"))
    return rows.select("id", "fraud_flag", "dest_fraud_count_op03", "dest_fraud_n_op03",
                       *encoding.fraud_rate_columns(prior, cfg))


def riskiest_receivers_new_rows(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT,
                                k: int = 20) -> DataFrame:
    """The k new risky transfers whose receivers have the worst smoothed fraud record.

    A top-k: each task keeps its own best k and only those are merged.
    """
    data = LedgerData(spark, folder, cfg)
    rated = _rate_of_targets(data.targets, data.history, cfg)
    return (rated.select("id", D, "dest_fraud_rate_op03", "dest_fraud_n_op03")
            .orderBy(F.col("dest_fraud_rate_op03").desc(), F.col("id").asc()).limit(k))


def enrich_origin(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    joined = J.join_profiles(data.targets, data.snapshot)
    cols = [F.col(c).cast("long").alias(c) if c == "orig_tenure" else F.col(c) for c in J.ENRICH_ORIGIN_ORDER]
    return joined.select("id", O, *cols)


def enrich_dest(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    joined = J.join_profiles(data.targets, data.snapshot)
    cols = [F.col(c).cast("double").alias(c) if c == "dest_fraud_n_op03" else F.col(c) for c in J.ENRICH_DEST_ORDER]
    return joined.select("id", D, *cols)


def enrich_pair(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    pair = P.pair_profile(P.edges(data.risk_history, cfg))
    return data.targets.join(pair, [O, D], "left").select("id", *J.PAIR_COLUMNS)


def fill_cold_start(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every profile column of each new transfer with its default where it is missing: a list in order of the names."""
    data = LedgerData(spark, folder, cfg)
    med = F.lit(data.snapshot.scalars.first()["med"]).cast("double")
    filled = J.fill_cold_start(J.join_profiles(data.targets, data.snapshot), med)
    return filled.select("id", F.array(*[F.col(c).cast("double") for c in sorted(J.PROFILE_COLUMNS)]).alias("profile"))


def novelty_flags(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Flags for senders never seen sending and receivers never seen receiving."""
    data = LedgerData(spark, folder, cfg)
    known = P.known_accounts(data.history, cfg)
    senders = known.where(F.col("role") == "origin").select(
        F.col("account").alias(O), F.lit(True).alias("_sender_known"), F.col("has_clean").alias("_sender_has_clean"))
    receivers = known.where(F.col("role") == "destination").select(
        F.col("account").alias(D), F.lit(True).alias("_receiver_known"),
        F.col("has_clean").alias("_receiver_has_clean"))
    joined = data.targets.join(senders, O, "left").join(receivers, D, "left")
    marks = [F.coalesce(F.col(m), F.lit(False)).alias(m) for m in
             ("_sender_known", "_sender_has_clean", "_receiver_known", "_receiver_has_clean")]
    return joined.select("id", *marks).select("id", *J.novelty_flags())


def leave_one_out_stats(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Count, mean and deviation of six families for history risky rows, without the row."""
    data = LedgerData(spark, folder, cfg)
    snap = data.snapshot
    med = snap.scalars.select("med").scalar()
    filled = J.fill_cold_start(J.join_profiles(data.stored_history.where(ledger.risk_flag(cfg)), snap, exact=True), med)
    loo = encoding.leave_one_out(filled, med)
    return loo.select("id", "orig_all_n", "orig_all_mean", "orig_all_std", "dest_all_n", "dest_all_mean",
                      "dest_all_std", "orig_op03_n", "orig_op03_mean", "orig_op03_std", "dest_op03_n",
                      "dest_op03_mean", "dest_op03_std", "pair_n", "pair_amt_mean", "pair_amt_std",
                      "dest_all_bal_mean", "dest_all_bal_std")


def leave_one_out_activity(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Recent activity and counterparty counts for history risky rows, without the row."""
    return encoding.activity_without_row(LedgerData(spark, folder, cfg).stored_history, cfg)


def cold_start_coverage(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """How many new risky transfers meet each cold-start or balance condition."""
    data = LedgerData(spark, folder, cfg)
    h = data.history
    senders = h.select(F.col(O).alias("_acct")).distinct().withColumn("_sends", F.lit(True))
    receivers = h.select(F.col(D).alias("_acct")).distinct().withColumn("_receives", F.lit(True))
    pairs = h.where(ledger.risk_flag(cfg)).select(O, D).distinct().withColumn("_pair", F.lit(True))
    t = (data.targets
         .join(senders.withColumnRenamed("_acct", O), O, "left")
         .join(receivers.withColumnRenamed("_acct", D), D, "left")
         .join(senders.withColumnRenamed("_acct", D).withColumnRenamed("_sends", "_recv_sends"), D, "left")
         .join(pairs, [O, D], "left"))

    def n(cond):
        return F.count(F.when(cond, 1))

    ob, oa = F.col("origin_balance_before"), F.col("origin_balance_after")
    db, da = F.col("destination_balance_before"), F.col("destination_balance_after")
    return t.agg(
        F.count(F.lit(1)).alias("risk_rows"),
        n(F.col("_sends").isNull()).alias("new_sender"),
        n(F.col("_receives").isNull()).alias("new_receiver"),
        n(F.col("_pair").isNotNull()).alias("known_pair"),
        n(F.col("_recv_sends").isNotNull()).alias("receiver_also_sends"),
        n(oa < 0).alias("overdrawn_sender"),
        n(oa == 0).alias("emptied_sender"),
        n(db == 0).alias("receiver_from_zero"),
        n(da < db).alias("shrinking_receiver"),
        n(F.abs(ob - oa - F.col("amount")) > 0.005).alias("sender_mismatch"))


def _feature_rows(spark: SparkSession, folder: str, cfg: RiskConfig, loo: bool = False) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    targets = data.stored_history.where(ledger.risk_flag(cfg)) if loo else data.targets
    return X.build_features(targets, data.snapshot, loo=loo, cfg=cfg)


def build_features_test(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Keys and the 149 features of every new risky transfer."""
    return _feature_rows(spark, folder, cfg)


def build_features_train_loo(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Keys, label and the 149 leave-one-out features of every history risky transfer."""
    return _feature_rows(spark, folder, cfg, loo=True)


def _family(name: str):
    family = getattr(X, name)
    row_only = name in ("balance_reconciliation", "balance_flags", "log_magnitudes", "balance_ratios")

    def job(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
        names = list(family(cfg))
        if row_only:
            return LedgerData(spark, folder, cfg).targets.select("id", *X.named(family(cfg)))
        return _feature_rows(spark, folder, cfg).select("id", *names)

    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} features of every new risky transfer."
    return job


balance_reconciliation = _family("balance_reconciliation")
balance_flags = _family("balance_flags")
log_magnitudes = _family("log_magnitudes")
balance_ratios = _family("balance_ratios")
profile_zscores = _family("profile_zscores")
profile_exceedance = _family("profile_exceedance")
activity_volume = _family("activity_volume")
pair_anomaly = _family("pair_anomaly")
recent_activity = _family("recent_activity")
burst_acceleration = _family("burst_acceleration")
activity_density = _family("activity_density")
mule_signals = _family("mule_signals")
risk_interactions = _family("risk_interactions")
collector_signals = _family("collector_signals")
inflow_acceleration = _family("inflow_acceleration")


def feature_matrix(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The learners' numeric input for history (leave-one-out) and new risky rows.

    Model columns only, in training order, as 32-bit floats with -999 for every missing
    value; `part` tells training rows from rows to score.
    """
    train = _feature_rows(spark, folder, cfg, loo=True)
    test = _feature_rows(spark, folder, cfg).withColumn("fraud_flag", F.lit(None).cast("int"))
    both = (train.select(F.lit("train").alias("part"), "id", "fraud_flag", *X.feature_columns())
            .unionByName(test.select(F.lit("test").alias("part"), "id", "fraud_flag", *X.feature_columns())))
    return both.select("part", "id", "fraud_flag", *to_matrix_columns(X.feature_columns(), cfg))

