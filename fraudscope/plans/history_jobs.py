"""Jobs over the labelled history: ingest, slices, scalars and profiles.

Each job takes a session and the folder holding the ledger tables, and returns a
DataFrame; jobs that store tables write them under the session's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.operators import approx as A
from fraudscope.operators import evaluation as E
from fraudscope.operators import profiles as P
from fraudscope.operators.enrich import load_snapshot, store_snapshot
from fraudscope.plans.context import LedgerData
from fraudscope.session import output_path
from fraudscope.sources import ledger, schemas

O, D = P.O, P.D


def ledger_ingest(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Clean the labelled ledger and store it partitioned by period; returns the stored history."""
    data = LedgerData(spark, folder, cfg)
    target = output_path(spark, "ledger_ingest", folder)
    history_path, _ = ledger.store_clean_history(data.train_raw, target, cfg)
    stored = ledger.read_stored_history(spark, history_path)
    return stored.withColumn("period", F.col("period").cast("int"))


def ledger_quarantine(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The labelled rows that cannot be profiled, with the reason."""
    return ledger.quarantine(LedgerData(spark, folder, cfg).train_raw, cfg)


def csv_ingest(spark: SparkSession, labelled: str, unlabelled: str, template: str, out: str,
               cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Load the three headed CSV deliveries into typed tables under `out` and return the clean history.

    The history and its quarantine, the unlabelled rows and the expected ids replace those of an earlier run.
    """
    history, _ = ledger.store_clean_history(ledger.read_csv_table(spark, labelled, schemas.LABELLED), out, cfg)
    for name, path, schema in (("unlabelled", unlabelled, schemas.UNLABELLED), ("template", template, schemas.SCORES)):
        ledger.read_csv_table(spark, path, schema).write.mode("overwrite").parquet(f"{out}/{name}")
    return ledger.read_stored_history(spark, history)


def unlabelled_ingest(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every unlabelled row, operation normalised, flagged risky and complete."""
    rows = ledger.unlabelled_rows(LedgerData(spark, folder, cfg).test_raw, cfg)
    return rows.select("id", "period", "operation", O, D, "risk", "complete")


def split_by_operation(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    h = LedgerData(spark, folder, cfg).history
    return h.select("id", "operation", ledger.risk_flag(cfg).alias("risk"))


def temporal_folds(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    h = LedgerData(spark, folder, cfg).history
    return E.fold_roles(h.select("id", "period"), cfg).select(
        F.col("cut").cast("int"), "id", "period", "role")


def trailing_window(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """History rows inside each trailing window ending at the history's last period."""
    h = LedgerData(spark, folder, cfg).history
    p_max = P.last_period(h)
    sizes = F.explode(F.array(*[F.lit(w) for w in (cfg.window_long, cfg.window_mid, cfg.window_short)]))
    return (h.select(sizes.alias("w"), "id", "period", ledger.risk_flag(cfg).alias("risk"))
            .where(F.col("period") >= p_max - F.col("w") + 1)
            .select(F.col("w").cast("int"), "id", "period", "risk"))


def ledger_overview(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    data = LedgerData(spark, folder, cfg)
    risk = ledger.risk_flag(cfg)
    train = data.history.agg(
        F.count(F.lit(1)).alias("train_rows"), F.count(F.when(risk, 1)).alias("train_risk_rows"),
        F.avg(F.when(risk, F.col("fraud_flag"))).cast("double").alias("train_risk_fraud_rate"),
        F.min("period").alias("train_period_min"), F.max("period").alias("train_period_max"))
    test = data.test.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count(F.when(risk, 1)).alias("test_risk_rows"),
        F.min("period").alias("test_period_min"), F.max("period").alias("test_period_max"))
    return train.crossJoin(test).select(
        "train_rows", "test_rows", "train_risk_rows", "test_risk_rows", "train_risk_fraud_rate",
        "train_period_min", "train_period_max", "test_period_min", "test_period_max")


def history_scalars(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.history_scalars(LedgerData(spark, folder, cfg).history, cfg)


def fold_history_scalars(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.history_scalars(P.fold_slices(LedgerData(spark, folder, cfg).history, cfg), cfg).select(
        F.col("cut").cast("int"), "med", "p_max", "prior")


def _risky(spark, folder, cfg) -> DataFrame:
    """The history's risky rows, for profiles that need no others."""
    return LedgerData(spark, folder, cfg).risk_history


def _recent(spark, folder, cfg, periods: int) -> DataFrame:
    """The history's last periods, for profiles that need no others."""
    h = LedgerData(spark, folder, cfg).history
    return h.where(F.col("period") > P.last_period(h) - periods)


def _origin_stats(spark, folder, cfg) -> DataFrame:
    return P.origin_stats(LedgerData(spark, folder, cfg).history, cfg)


def _dest_stats(spark, folder, cfg) -> DataFrame:
    return P.dest_stats(LedgerData(spark, folder, cfg).history, cfg)


def origin_clean_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    h = LedgerData(spark, folder, cfg).history
    stats = P.origin_stats(h, cfg).where(F.col("_rows_clean") > 0)
    q75 = P.origin_upper_quartiles(h, cfg).select(O, "orig_clean_q75")
    return stats.join(q75, O, "left").select(
        O, "orig_clean_n", "orig_clean_mean", "orig_clean_std", "orig_clean_max", "orig_clean_q75",
        "orig_clean_bal_mean", "orig_clean_bal_std")


def dest_clean_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _dest_stats(spark, folder, cfg).where(F.col("_rows_clean") > 0).select(
        D, "dest_clean_n", "dest_clean_mean", "dest_clean_std", "dest_clean_bal_mean")


def origin_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _origin_stats(spark, folder, cfg).select(
        O, "orig_all_n", "orig_all_mean", "orig_all_std", "orig_all_sum", "orig_all_sumsq", "orig_tenure")


def dest_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return _dest_stats(spark, folder, cfg).select(
        D, "dest_all_n", "dest_all_mean", "dest_all_std", "dest_all_sum", "dest_all_sumsq",
        "dest_all_bal_mean", "dest_all_bal_std", "dest_all_bal_sum", "dest_all_bal_sumsq")


def counterparty_degree(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.counterparty_degree(P.edges(LedgerData(spark, folder, cfg).history, cfg))


def origin_risk_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    h = _risky(spark, folder, cfg)
    stats = P.origin_stats(h, cfg).where(F.col("_rows_risk") > 0)
    q75 = P.origin_upper_quartiles(h, cfg).select(O, "orig_op03_q75")
    return stats.join(q75, O, "left").select(
        O, "orig_op03_n", "orig_op03_mean", "orig_op03_std", "orig_op03_sum", "orig_op03_sumsq",
        "orig_op03_max", "orig_op03_q75", "orig_op03_active_periods")


def dest_risk_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.dest_stats(_risky(spark, folder, cfg), cfg).where(F.col("_rows_risk") > 0).select(
        D, "dest_op03_n", "dest_op03_mean", "dest_op03_std", "dest_op03_sum", "dest_op03_sumsq",
        "dest_op03_bal_mean")


def dest_outflow_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.outflow_profile(_origin_stats(spark, folder, cfg))


def origin_velocity_long(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.origin_stats(_recent(spark, folder, cfg, cfg.window_long), cfg).where(F.col("_rows_long") > 0).select(
        O, "orig_vel_n", "orig_vel_n_ops", "orig_vel_amt_sum", "orig_vel_op03_n", "orig_vel_op03_sum")


def origin_velocity_short(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.origin_stats(_recent(spark, folder, cfg, cfg.window_short), cfg).where(F.col("_rows_short_risk") > 0).select(
        O, "orig_vel5_op03_n")


def dest_velocity_long(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.dest_stats(_recent(spark, folder, cfg, cfg.window_long), cfg).where(F.col("_rows_long") > 0).select(
        D, "dest_vel_n", "dest_vel_amt_sum", "dest_vel_op03_n")


def dest_velocity_mid(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.dest_stats(_recent(spark, folder, cfg, cfg.window_mid), cfg).where(F.col("_rows_mid") > 0).select(
        D, "dest_vel10_amt_sum", "dest_vel10_op03_n")


def dest_velocity_short(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.dest_stats(_recent(spark, folder, cfg, cfg.window_short), cfg).where(F.col("_rows_short") > 0).select(
        D, "dest_vel5_n", "dest_vel5_amt_sum", "dest_vel5_op03_n")


def pair_profile(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.pair_profile(P.edges(_risky(spark, folder, cfg), cfg))


def dest_label_counts(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.dest_label_counts(LedgerData(spark, folder, cfg).history, cfg)


def known_accounts(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    return P.known_accounts(LedgerData(spark, folder, cfg).history, cfg)


def fraud_by_operation(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Rows, frauds and fraud rate of each operation: the scorer relies on all frauds being of the risky one."""
    counts = LedgerData(spark, folder, cfg).history.groupBy("operation").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("fraud_flag").cast("long").alias("n_frauds"))
    return counts.select("*", (F.col("n_frauds") / F.col("n_rows")).alias("fraud_rate"))


def class_weights(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Per cut, the weight of each risky fit row; frauds balance the honest rows in total."""
    data = LedgerData(spark, folder, cfg)
    fit = E.fold_roles(data.risk_history.select("id", "period", "fraud_flag"), cfg).where(F.col("role") == "fit")
    return E.class_weights(fit.select("cut", "id", "fraud_flag"), ["cut"]).select(
        F.col("cut").cast("int"), "id", "fraud_flag", "weight")


def approx_history_median(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The history's median amount from a quantile sketch, within the configured rank error."""
    return A.approx_median(LedgerData(spark, folder, cfg).history, cfg)


def approx_origin_q75(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Each sender's upper quartile of clean amounts from a quantile sketch."""
    return A.approx_origin_q75(LedgerData(spark, folder, cfg).history, cfg)


def approx_counterparty_degree(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Distinct counterparties per account and role from HyperLogLog++ sketches."""
    return A.approx_counterparty_degree(LedgerData(spark, folder, cfg).history, cfg)


def profile_snapshot_store(spark: SparkSession, folder: str, cfg: RiskConfig = DEFAULT,
                           path: str | None = None) -> DataFrame:
    """Store every sender, receiver and pair profile and the history scalars as tables.

    Later batches enrich from these tables (`load_snapshot`) instead of rereading and
    re-aggregating the history. Returns one row per stored table: its name, folder and
    row count, read back from what was written.
    """
    target = path or output_path(spark, "profile_snapshot_store", folder)
    written = store_snapshot(LedgerData(spark, folder, cfg).snapshot, target)
    stored = load_snapshot(spark, target)
    parts = [getattr(stored, name).groupBy().count().select(
        F.lit(name).alias("table"), F.lit(location).alias("path"), F.col("count").alias("rows"))
        for name, location in written.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
