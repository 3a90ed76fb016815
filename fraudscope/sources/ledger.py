"""Reading, cleaning and storing the transaction ledgers.

The labelled history arrives dirty: repeated deliveries, operation codes in odd case or
with white space, missing keys. `clean_history` turns it into the history every profile is
computed from: operation normalised, unusable rows removed (and reported by
`quarantine`), one row per transaction id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.config import DEFAULT, RiskConfig
from fraudscope.functions import normalise_operation
from fraudscope.sources import schemas


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet scan, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# How ledgers stand in CSV files: quotes are doubled inside quoted fields, white space counts, a backslash is plain text.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV file, or a folder of such files with one column order, in the types of `schema`.

    The header tells which field belongs to which column. An empty field is NULL and a
    quoted empty field an empty text. A value that does not fit its type stops the read.
    Texts may hold line breaks, so each file is read by one task: deliver large ledgers in many files.
    """
    header = spark.read.options(**CSV_FORMAT, multiLine=True).csv(path).columns
    # With a null marker that no text holds, an empty text is not taken for NULL.
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", nullValue="\u0001", emptyValue="")
    return reader.schema(T.StructType([schema[name] for name in header])).csv(path).select(*schema.names)


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LABELLED)


def read_unlabelled(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.UNLABELLED)


def unusable_reason(cfg: RiskConfig = DEFAULT) -> Column:
    """Why a row cannot be profiled, or NULL when it can (expects a normalised operation)."""
    return (F.when(F.col("period").isNull(), F.lit("missing_period"))
            .when(F.col("operation").isNull(), F.lit("missing_operation"))
            .when(~F.col("operation").isin(*cfg.operations), F.lit("unknown_operation"))
            .when(F.col("origin_account").isNull(), F.lit("missing_origin_account"))
            .when(F.col("destination_account").isNull(), F.lit("missing_destination_account")))


def with_normalised_operation(df: DataFrame) -> DataFrame:
    return df.withColumn("operation", normalise_operation(F.col("operation")))


def flag_usability(df: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Normalise the operation and add `reason` (NULL for usable rows)."""
    return with_normalised_operation(df).withColumn("reason", unusable_reason(cfg))


def clean_history(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The clean labelled history H: usable rows, operation normalised, one row per id.

    Repeated deliveries are exact copies, so keeping any one of them is exact. The
    deduplication is a single hash aggregation, partially combined before the shuffle;
    ids are spread over the whole 64-bit range, so no key is hot. Period and operation are
    keys too, so that filters on them reach the scan.
    """
    flagged = flag_usability(raw, cfg)
    usable = flagged.where(F.col("reason").isNull()).select(*schemas.LABELLED_COLUMNS)
    return usable.dropDuplicates(["id", "period", "operation"])


def quarantine(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """The rows `clean_history` leaves out, each with its reason."""
    flagged = flag_usability(raw, cfg)
    return flagged.where(F.col("reason").isNotNull())


def risk_flag(cfg: RiskConfig = DEFAULT) -> Column:
    """True for the risky operation, False otherwise (also for a NULL operation)."""
    return F.coalesce(F.col("operation") == F.lit(cfg.risk_operation), F.lit(False))


def unlabelled_rows(raw: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Every unlabelled row, operation normalised, with `risk` and `complete` flags.

    No row is dropped: each id must receive a score, even when it cannot be profiled.
    """
    df = with_normalised_operation(raw)
    complete = (F.col("period").isNotNull() & F.col("operation").isNotNull()
                & F.col("origin_account").isNotNull() & F.col("destination_account").isNotNull())
    return df.withColumn("risk", risk_flag(cfg)).withColumn("complete", complete)


def risk_targets(raw_unlabelled: DataFrame, cfg: RiskConfig = DEFAULT) -> DataFrame:
    """Unlabelled rows of the risky operation: the rows a model scores."""
    df = with_normalised_operation(raw_unlabelled)
    return df.where(F.col("operation") == F.lit(cfg.risk_operation))


def store_clean_history(raw: DataFrame, path: str, cfg: RiskConfig = DEFAULT) -> tuple[str, str]:
    """Write H partitioned by period, and the quarantine beside it; a rerun replaces both.

    After the deduplication a rebalance by period lays the files out. Spark splits a large
    period over as many tasks as its size asks for.
    """
    flagged = flag_usability(raw, cfg)
    usable = (flagged.where(F.col("reason").isNull()).select(*schemas.LABELLED_COLUMNS)
              .dropDuplicates(["id", "period", "operation"]))
    clean = usable.hint("rebalance", "period")
    history_path, quarantine_path = f"{path}/history", f"{path}/quarantine"
    clean.write.mode("overwrite").partitionBy("period").parquet(history_path)
    (flagged.where(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(quarantine_path))
    return history_path, quarantine_path


def read_stored_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read a history written by `store_clean_history`, in ledger column order."""
    return spark.read.parquet(history_path).select(*schemas.LABELLED_COLUMNS)
