"""OHLCV bars from trades: one aggregate list shared by the batch and streaming jobs.

Open, close and the first and last trade ids follow arrival order, which is
packed into one DECIMAL(38,0) key (see ``arrival_key``) so that ``min_by`` and
``max_by`` stay in hash aggregation with a map-side partial step.  A hot symbol
or minute therefore costs one partial row per task, never a whole group in one
task.  Sums are exact decimals: price x qty is DECIMAL(38,16).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import arrival_key, floor_time
from tickloom.schemas import DEC, NOTIONAL

BAR_COLUMNS = ["symbol", "minute", "open", "high", "low", "close", "volume", "quote_volume", "trades",
               "taker_base", "taker_quote", "first_trade_id", "last_trade_id"]

PARTIAL_COLUMNS = ["symbol", "minute", "first_key", "last_key", "open", "high", "low", "close", "volume",
                   "quote_volume", "trades", "taker_base", "taker_quote", "first_trade_id", "last_trade_id"]


def with_order(trades: DataFrame, width_s: int = 60) -> DataFrame:
    """Adds ``akey`` (arrival order) and ``minute`` (event time floored to the window width)."""
    return (trades.withColumn("akey", arrival_key())
            .withColumn("minute", floor_time("event_ts", width_s)))


def _taker(c):
    return F.when(~F.col("is_buyer_maker"), c).otherwise(F.lit(0))


def partial_bars(ordered: DataFrame) -> DataFrame:
    """Bar accumulators per (symbol, minute), keeping the arrival keys of the first and last trade.

    Partial bars of disjoint trade sets merge with ``merge_partial_bars``.
    """
    notional = (F.col("price") * F.col("qty")).cast(NOTIONAL)
    return ordered.groupBy("symbol", "minute").agg(
        F.min("akey").alias("first_key"),
        F.max("akey").alias("last_key"),
        F.min_by("price", "akey").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "akey").alias("close"),
        F.sum("qty").cast(DEC).alias("volume"),
        F.sum(notional).cast(NOTIONAL).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(_taker(F.col("qty"))).cast(DEC).alias("taker_base"),
        F.sum(_taker(notional)).cast(NOTIONAL).alias("taker_quote"),
        F.min_by("trade_id", "akey").alias("first_trade_id"),
        F.max_by("trade_id", "akey").alias("last_trade_id"),
    )


def merge_partial_bars(partials: DataFrame) -> DataFrame:
    """Combine partial bars of the same (symbol, minute) into one."""
    return partials.groupBy("symbol", "minute").agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").cast(DEC).alias("volume"),
        F.sum("quote_volume").cast(NOTIONAL).alias("quote_volume"),
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("taker_base").cast(DEC).alias("taker_base"),
        F.sum("taker_quote").cast(NOTIONAL).alias("taker_quote"),
        F.min_by("first_trade_id", "first_key").alias("first_trade_id"),
        F.max_by("last_trade_id", "last_key").alias("last_trade_id"),
    )


def finish_bars(partials: DataFrame) -> DataFrame:
    return partials.select(*BAR_COLUMNS)


def build_bars(trades: DataFrame, width_s: int = 60) -> DataFrame:
    """Bars per symbol and UTC window of ``width_s`` seconds; no row for a window without trades."""
    return finish_bars(partial_bars(with_order(trades, width_s)))
