"""Declared schemas of the relay tables and of the tables the jobs publish.

Reading with a declared schema keeps a job from silently accepting a changed
upstream layout; Parquet files whose columns differ in type fail the read.
Timestamps are UTC wall-clock values without a zone (``timestamp_ntz``) and
amounts are whole wei in ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

PAYLOAD_DELIVERIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("inserted_at", T.TimestampNTZType()),
        T.StructField("slot", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("proposer_pubkey", T.StringType()),
        T.StructField("proposer_fee_recipient", T.StringType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("num_tx", T.IntegerType()),
        T.StructField("value", WEI),
        T.StructField("extra_data", T.StringType()),
    ]
)

BLOCK_BUILDERS = T.StructType(
    [
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("is_high_prio", T.BooleanType()),
        T.StructField("is_blacklisted", T.BooleanType()),
        T.StructField("collateral_wei", WEI),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

BUILDER_ALIASES = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("v", T.StringType()),
    ]
)

BLOCK_PROFITABILITY = T.StructType(
    [
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("fee_recipient", T.StringType()),
        T.StructField("proposer_payment_wei", WEI),
        T.StructField("builder_profit_wei", WEI),
        T.StructField("burnt_fees_wei", WEI),
        T.StructField("tx_count", T.IntegerType()),
        T.StructField("measured_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "payload_deliveries": PAYLOAD_DELIVERIES,
    "block_builders": BLOCK_BUILDERS,
    "builder_aliases": BUILDER_ALIASES,
    "block_profitability": BLOCK_PROFITABILITY,
}

# Published tables.

LEADERBOARD_ROWS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("blocks", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

ORG_SHARE_ROWS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("org", T.StringType()),
        T.StructField("blocks", T.IntegerType()),
        T.StructField("share", T.StringType()),
    ]
)

DIGESTS = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
    ]
)

SINK_ROWS = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
    ]
)

DAILY_COUNTS = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("builder_pubkey", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
