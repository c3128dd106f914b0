"""Decode landed REST candle pages into one row per candle, prices kept as sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import CANDLE_PAGE_BODY, MEASURES

PAGE_ID = ["symbol", "dt", "page", "fetched_at"]

# Positions of the fields inside one candle array, in the exchange's order:
# open_time, open, high, low, close, volume, close_time, quote_volume, trades,
# taker_base, taker_quote, ignore.  close_time and ignore are not kept.
CANDLE_FIELDS = {
    "open_time": 0, "open": 1, "high": 2, "low": 3, "close": 4, "volume": 5,
    "quote_volume": 7, "trades": 8, "taker_base": 9, "taker_quote": 10,
}

CANDLE_COLUMNS = ["symbol", "dt", "page", "fetched_at", "pos", "open_time"] + \
    ["open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_base", "taker_quote"] + ["minute"]


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per element of every page row (copies of a page row are not removed here)."""
    exploded = pages.select(*PAGE_ID, F.posexplode(F.from_json("body", CANDLE_PAGE_BODY)).alias("pos", "c"))
    cols = [F.col("c")[CANDLE_FIELDS["open_time"]].cast("bigint").alias("open_time")]
    for name in ["open", "high", "low", "close", "volume", "quote_volume"]:
        cols.append(F.col("c")[CANDLE_FIELDS[name]].alias(name))
    cols.append(F.col("c")[CANDLE_FIELDS["trades"]].cast("bigint").alias("trades"))
    for name in ["taker_base", "taker_quote"]:
        cols.append(F.col("c")[CANDLE_FIELDS[name]].alias(name))
    out = exploded.select(*PAGE_ID, F.col("pos").cast("int").alias("pos"), *cols)
    return out.withColumn("minute", F.timestamp_millis("open_time"))


def decode_candle_pages(pages: DataFrame) -> DataFrame:
    """One row per candle of every distinct page row, all fetches included, nothing clipped."""
    return explode_pages(pages.dropDuplicates(PAGE_ID)).select(*CANDLE_COLUMNS)


assert set(MEASURES) <= set(CANDLE_COLUMNS)
