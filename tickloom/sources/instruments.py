"""Flatten exchange instrument listing responses into one typed row per listed pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.schemas import DEC, INSTRUMENT_BODY

# Filter types and the fields lifted from each, as (filter type, JSON field, column).
FILTER_FIELDS = [
    ("PRICE_FILTER", "tickSize", "tick_size"),
    ("PRICE_FILTER", "minPrice", "min_price"),
    ("PRICE_FILTER", "maxPrice", "max_price"),
    ("LOT_SIZE", "stepSize", "step_size"),
    ("LOT_SIZE", "minQty", "min_qty"),
    ("LOT_SIZE", "maxQty", "max_qty"),
    ("NOTIONAL", "minNotional", "min_notional"),
    ("NOTIONAL", "maxNotional", "max_notional"),
]

INSTRUMENT_COLUMNS = ["symbol", "status", "base_asset", "quote_asset", "base_precision", "quote_precision",
                      "spot_trading_allowed", "margin_trading_allowed"] + [c for _, _, c in FILTER_FIELDS]


def _last_filter(filter_type: str):
    """The last filter object of a type in the element's filters (NULL when absent)."""
    return F.try_element_at(F.filter(F.col("e.filters"), lambda f: f["filterType"] == F.lit(filter_type)),
                            F.lit(-1))


def flatten_instruments(responses: DataFrame) -> DataFrame:
    """One row per (response_id, symbol); a symbol repeated in a response keeps its later element."""
    elements = responses.select(
        "response_id", "snapshot_date", "fetched_at",
        F.posexplode(F.from_json("body", INSTRUMENT_BODY)["symbols"]).alias("pos", "e"))
    filters = {t: _last_filter(t) for t in {t for t, _, _ in FILTER_FIELDS}}
    cols = [
        F.col("e.symbol").alias("symbol"), F.col("e.status").alias("status"),
        F.col("e.baseAsset").alias("base_asset"), F.col("e.quoteAsset").alias("quote_asset"),
        F.col("e.baseAssetPrecision").alias("base_precision"), F.col("e.quotePrecision").alias("quote_precision"),
        F.col("e.isSpotTradingAllowed").alias("spot_trading_allowed"),
        F.col("e.isMarginTradingAllowed").alias("margin_trading_allowed"),
    ]
    cols += [filters[t][field].try_cast(DEC).alias(col) for t, field, col in FILTER_FIELDS]
    flat = elements.select("response_id", "snapshot_date", "fetched_at", "pos", *cols)
    later = Window.partitionBy("response_id", "symbol").orderBy(F.col("pos").desc())
    return (flat.withColumn("_r", F.row_number().over(later)).where("_r = 1")
            .select("response_id", "snapshot_date", "fetched_at", *INSTRUMENT_COLUMNS))
