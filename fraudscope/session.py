"""Session settings and the shared folder that holds checkpoints and written outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (skewed receivers such as collectors
# are split by the skew-join rule), UTC timestamps and Arrow for the pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fraudscope",
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """Create or reuse a session with the settings above (used by tests and local runs)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints: the cluster's `spark.checkpoint.dir`, else one of our own.

    A cluster names a shared folder in `spark.checkpoint.dir`; it is used as it is. Only a
    local session without that setting gets a fresh folder of its own, since a machine-local
    folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fraudscope-ckpt-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet in the shared checkpoint folder and read back from there.

    Jobs that read a table several times read the files, with column pruning and pushed
    filters, and do not recompute it. The files are removed when the application ends.
    """
    spark = df.sparkSession
    name = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(name, compression="zstd")
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(name)


def table_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and last change of a file or folder, which tell whether results made from it still hold."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(place).getLength(), files.getFileStatus(place).getModificationTime()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names no path.

    `fraudscope.output.dir` wins; otherwise a sub-folder of the warehouse, which is shared on
    a cluster and the same in every session, so reruns replace their output and feeds resume.
    """
    named = spark.conf.get("fraudscope.output.dir", None)
    if named:
        return named.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fraudscope-output"


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for `job` run over the input folder `source`.

    Rerunning the job over the same input reuses (and replaces) the same folder.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
