"""Declared schemas. Nothing in the library infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

# Trailing sums the API reports for volume, fees and fee/TVL, in this key order.
WINDOW_KEYS = ["min_30", "hour_1", "hour_2", "hour_4", "hour_12", "hour_24"]
WINDOW_STATS = StructType([StructField(k, DoubleType()) for k in WINDOW_KEYS])

# One pool object as the API sends it (32 fields).
POOL = StructType([
    StructField("address", StringType()),
    StructField("apr", DoubleType()),
    StructField("apy", DoubleType()),
    StructField("base_fee_percentage", StringType()),
    StructField("bin_step", IntegerType()),
    StructField("cumulative_fee_volume", StringType()),
    StructField("cumulative_trade_volume", StringType()),
    StructField("current_price", DoubleType()),
    StructField("farm_apr", DoubleType()),
    StructField("farm_apy", DoubleType()),
    StructField("fee_tvl_ratio", WINDOW_STATS),
    StructField("fees", WINDOW_STATS),
    StructField("fees_24h", DoubleType()),
    StructField("hide", BooleanType()),
    StructField("is_blacklisted", BooleanType()),
    StructField("launchpad", StringType()),
    StructField("liquidity", StringType()),
    StructField("max_fee_percentage", StringType()),
    StructField("mint_x", StringType()),
    StructField("mint_y", StringType()),
    StructField("name", StringType()),
    StructField("protocol_fee_percentage", StringType()),
    StructField("reserve_x", StringType()),
    StructField("reserve_x_amount", DecimalType(38, 0)),
    StructField("reserve_y", StringType()),
    StructField("reserve_y_amount", DecimalType(38, 0)),
    StructField("reward_mint_x", StringType()),
    StructField("reward_mint_y", StringType()),
    StructField("tags", ArrayType(StringType())),
    StructField("today_fees", DoubleType()),
    StructField("trade_volume_24h", DoubleType()),
    StructField("volume", WINDOW_STATS),
])
POOL_FIELDS = [f.name for f in POOL.fields]

# A landed pool row: the poll, its page and position, then the pool object.
LANDED_POOL = StructType([
    StructField("created_at", LongType(), False),
    StructField("page", IntegerType(), False),
    StructField("pos", IntegerType(), False),
] + POOL.fields)

# One raw API response.
API_PAGE = StructType([
    StructField("created_at", LongType(), False),
    StructField("page", IntegerType(), False),
    StructField("body", StringType(), False),
])

# A page body read only down to its list of pool objects, each kept as JSON text.
PAGE_ENVELOPE = StructType([
    StructField("pairs", ArrayType(StringType())),
    StructField("total", LongType()),
])

# A page body inside a larger object, whose last field shows that the body was read to its end.
WRAPPED_PAGE = StructType([
    StructField("body", ArrayType(PAGE_ENVELOPE)),
    StructField("whole", BooleanType()),
])

# One archive line: the archive time and the page body.
ARCHIVE_ENVELOPE = StructType([
    StructField("timestamp", StringType()),
    StructField("data", StringType()),
])

ARCHIVE_LINE = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
])

TOKENS = StructType([
    StructField("id", LongType(), False),
    StructField("mint", StringType(), False),
    StructField("symbol", StringType(), True),
])

PAIRS = StructType([
    StructField("id", LongType(), False),
    StructField("pair_address", StringType(), False),
    StructField("name", StringType(), False),
    StructField("mint_x_id", LongType(), False),
    StructField("mint_y_id", LongType(), False),
    StructField("bin_step", IntegerType(), False),
    StructField("base_fee_percentage", DoubleType(), False),
    StructField("hide", BooleanType(), False),
    StructField("is_blacklisted", BooleanType(), False),
])

PAIR_HISTORY = StructType([
    StructField("created_at", TimestampNTZType(), False),
    StructField("pair_id", LongType(), False),
    StructField("price", DoubleType(), False),
    StructField("liquidity", DoubleType(), False),
    StructField("cumulative_trade_volume", DoubleType(), False),
    StructField("cumulative_fee_volume", DoubleType(), True),
])

# The validated snapshot every load starts from.
SNAPSHOT = StructType([
    StructField("created_at", TimestampNTZType()),
    StructField("address", StringType()),
    StructField("name", StringType()),
    StructField("mint_x", StringType()),
    StructField("mint_y", StringType()),
    StructField("bin_step", IntegerType()),
    StructField("base_fee_percentage", DoubleType()),
    StructField("liquidity", DoubleType()),
    StructField("cumulative_trade_volume", DoubleType()),
    StructField("cumulative_fee_volume", DoubleType()),
    StructField("price", DoubleType()),
    StructField("hide", BooleanType()),
    StructField("is_blacklisted", BooleanType()),
    StructField("page", IntegerType()),
    StructField("pos", IntegerType()),
])
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

REJECTS = StructType([
    StructField("created_at", LongType()),
    StructField("page", IntegerType()),
    StructField("pos", IntegerType()),
    StructField("address", StringType()),
    StructField("reason", StringType()),
])

def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more (nullable) field; the original is unchanged."""
    return StructType(list(schema.fields) + [StructField(name, data_type)])


# Columns of the wide history view, in order.
WIDE_HISTORY_COLUMNS = [
    "created_at", "pair_address", "name", "bin_step", "base_fee_percentage", "hide",
    "is_blacklisted", "mint_x", "symbol_x", "mint_y", "symbol_y", "price", "liquidity",
    "cumulative_trade_volume", "cumulative_fee_volume",
]
