"""Incremental maintenance of the stored receiver amount profile.

The store keeps, per receiver, the count, sum and sum of squares of amounts plus the mean
and the sum of squared deviations (M2), which merge exactly and stably (Chan et al.'s
pairwise update) without revisiting old rows. A merge writes a new version next to the
old ones, together with the ids it absorbed; merging rows whose ids were absorbed before
changes nothing, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

D = "destination_account"
PROFILE_COLUMNS = ["destination_account", "dest_all_n", "dest_all_sum", "dest_all_sumsq", "dest_all_mean",
                   "dest_all_std"]


def moments(rows: DataFrame) -> DataFrame:
    """Per receiver: n, sum, sum of squares, mean and M2 of non-null amounts."""
    return rows.groupBy(D).agg(
        F.count("amount").alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("s"),
        F.coalesce(F.sum(F.col("amount") * F.col("amount")), F.lit(0.0)).alias("q"),
        F.avg("amount").alias("mean"),
        F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0)).alias("m2"))


def merge_moments(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two moment tables keyed by receiver (full outer)."""
    j = a.alias("a").join(b.alias("b"), D, "full")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    ma, mb = F.col("a.mean"), F.col("b.mean")
    n = na + nb
    delta = mb - ma
    mean = (F.when(nb == 0, ma).when(na == 0, mb)
            .otherwise(ma + delta * nb / n))
    m2 = (F.when(nb == 0, F.col("a.m2")).when(na == 0, F.col("b.m2"))
          .otherwise(F.col("a.m2") + F.col("b.m2") + delta * delta * na * nb / n))
    return j.select(D, n.alias("n"),
                    (F.coalesce(F.col("a.s"), F.lit(0.0)) + F.coalesce(F.col("b.s"), F.lit(0.0))).alias("s"),
                    (F.coalesce(F.col("a.q"), F.lit(0.0)) + F.coalesce(F.col("b.q"), F.lit(0.0))).alias("q"),
                    mean.alias("mean"), F.coalesce(m2, F.lit(0.0)).alias("m2"))


def as_profile(m: DataFrame) -> DataFrame:
    std = F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).otherwise(F.lit(0.0))
    return m.select(D, F.col("n").cast("long").alias("dest_all_n"), F.col("s").alias("dest_all_sum"),
                    F.col("q").alias("dest_all_sumsq"), F.col("mean").alias("dest_all_mean"),
                    std.alias("dest_all_std"), "n", "s", "q", "mean", "m2")


class ReceiverProfileStore:
    """Versioned receiver profile under `root`: `version=<k>/profile` and `version=<k>/ids`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[int]:
        try:
            marks = self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException:
            return []
        return sorted(r["version"] for r in marks.collect())

    def exists(self) -> bool:
        return bool(self._versions())

    def _commit(self, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{self.root}/versions")

    def create(self, history: DataFrame) -> None:
        """Version 0: the profile of the history and the ids it holds."""
        as_profile(moments(history)).write.mode("overwrite").parquet(f"{self.root}/version=0/profile")
        history.select("id").write.mode("overwrite").parquet(f"{self.root}/version=0/ids")
        self._commit(0)

    def current(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version={self._versions()[-1]}/profile")

    def absorbed_ids(self) -> DataFrame:
        paths = [f"{self.root}/version={v}/ids" for v in self._versions()]
        return self.spark.read.parquet(*paths)

    def merge(self, rows: DataFrame) -> bool:
        """Merge rows not absorbed before; returns False when there was nothing new."""
        new = rows.join(self.absorbed_ids(), "id", "left_anti").persist()
        if new.isEmpty():
            new.unpersist()
            return False
        version = self._versions()[-1] + 1
        merged = merge_moments(self.current().select(D, "n", "s", "q", "mean", "m2"), moments(new))
        as_profile(merged).write.mode("overwrite").parquet(f"{self.root}/version={version}/profile")
        new.select("id").write.mode("overwrite").parquet(f"{self.root}/version={version}/ids")
        new.unpersist()
        self._commit(version)
        return True
