"""Explicit schemas at every boundary: landed tables, wire payloads and stored layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Warehouse decimal: prices and sizes at rest.
DEC = T.DecimalType(38, 12)
# Trade price and quantity as sent on the wire (8 fractional digits).
PRICE = T.DecimalType(18, 8)
QTY = T.DecimalType(19, 8)
# Exact price x quantity products and their sums.
NOTIONAL = T.DecimalType(38, 16)

# The eight candle measures, in the order the exchange sends them.
MEASURES = ["open", "high", "low", "close", "volume", "quote_volume", "taker_base", "taker_quote"]

TRADE_MESSAGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("arrived_at", T.TimestampType(), False),
])

CANDLE_PAGES = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("dt", T.DateType(), False),
    T.StructField("page", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

INSTRUMENT_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("snapshot_date", T.DateType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

TRACKED_PAIRS = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("base_asset", T.StringType(), True),
    T.StructField("quote_asset", T.StringType(), True),
    T.StructField("enabled", T.BooleanType(), True),
    T.StructField("added_at", T.TimestampType(), True),
])

HEARTBEAT_LOG = T.StructType([
    T.StructField("host", T.StringType(), False),
    T.StructField("service", T.StringType(), False),
    T.StructField("checked_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), True),
])

HEALTH_POLICY = T.StructType([
    T.StructField("service", T.StringType(), False),
    T.StructField("stale_s", T.DoubleType(), False),
    T.StructField("require_progress", T.BooleanType(), False),
])

LOAD_HISTORY = T.StructType([
    T.StructField("load_id", T.LongType(), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("dt", T.DateType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
])

LANDED = {
    "trade_messages": TRADE_MESSAGES,
    "candle_pages": CANDLE_PAGES,
    "instrument_responses": INSTRUMENT_RESPONSES,
    "tracked_pairs": TRACKED_PAIRS,
    "heartbeat_log": HEARTBEAT_LOG,
    "health_policy": HEALTH_POLICY,
    "load_history": LOAD_HISTORY,
}

# A candle page body: an array of 12-element positional arrays; every value is
# read as its JSON text so that prices keep the digits the exchange sent.
CANDLE_PAGE_BODY = T.ArrayType(T.ArrayType(T.StringType()))

# The fields of one listed pair in an instrument listing response.
_FILTER = T.StructType([
    T.StructField(name, T.StringType(), True)
    for name in ["filterType", "tickSize", "minPrice", "maxPrice",
                 "stepSize", "minQty", "maxQty", "minNotional", "maxNotional"]
])
INSTRUMENT_BODY = T.StructType([
    T.StructField("symbols", T.ArrayType(T.StructType([
        T.StructField("symbol", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("baseAsset", T.StringType(), True),
        T.StructField("quoteAsset", T.StringType(), True),
        T.StructField("baseAssetPrecision", T.IntegerType(), True),
        T.StructField("quotePrecision", T.IntegerType(), True),
        T.StructField("isSpotTradingAllowed", T.BooleanType(), True),
        T.StructField("isMarginTradingAllowed", T.BooleanType(), True),
        T.StructField("filters", T.ArrayType(_FILTER), True),
    ])), True),
])

# Clean candles as stored in the day/symbol partitioned layer.  ``symbol`` and
# ``dt`` come from the folder names.
CANDLE_LAYER = T.StructType([
    T.StructField("minute", T.TimestampType(), True),
    T.StructField("open_time", T.LongType(), True),
    T.StructField("trades", T.LongType(), True),
] + [T.StructField(m, T.StringType(), True) for m in MEASURES] + [
    T.StructField("dt", T.DateType(), True),
    T.StructField("symbol", T.StringType(), True),
])
