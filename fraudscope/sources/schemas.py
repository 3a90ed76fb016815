"""Fixed schemas of the ledgers and score tables; nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("operation", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("origin_account", T.StringType()),
    T.StructField("origin_balance_before", T.DoubleType()),
    T.StructField("origin_balance_after", T.DoubleType()),
    T.StructField("destination_account", T.StringType()),
    T.StructField("destination_balance_before", T.DoubleType()),
    T.StructField("destination_balance_after", T.DoubleType()),
]

# Unlabelled transactions (later traffic to be scored).
UNLABELLED = T.StructType(LEDGER_FIELDS)
# Labelled history.
LABELLED = T.StructType(LEDGER_FIELDS + [T.StructField("fraud_flag", T.IntegerType())])
# Live feed: unlabelled rows with their arrival time.
FEED = T.StructType(LEDGER_FIELDS + [T.StructField("received_at", T.TimestampType())])

LEDGER_COLUMNS = [f.name for f in LEDGER_FIELDS]
LABELLED_COLUMNS = LEDGER_COLUMNS + ["fraud_flag"]

# Published output and the expected-id template share this shape.
SCORES = T.StructType([T.StructField("id", T.LongType()), T.StructField("target", T.DoubleType())])

# Learner scores on backtest validation rows.
FOLD_SCORES = T.StructType([
    T.StructField("cut", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("score_a", T.DoubleType()),
    T.StructField("score_b", T.DoubleType()),
])

# Early-stopping log: stop-window AP of the first `trees` trees.
STOP_CURVES = T.StructType([
    T.StructField("cut", T.IntegerType()),
    T.StructField("learner", T.StringType()),
    T.StructField("trees", T.IntegerType()),
    T.StructField("stop_ap", T.DoubleType()),
])
