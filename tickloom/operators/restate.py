"""Bars restated from all trades, late ones included and repeated ones counted once, beside the stream's bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import arrival_key, floor_time, trade_order
from tickloom.operators import bars as bar_ops
from tickloom.operators.reconcile import verdict


def restated_bars(trades: DataFrame, width_s: int = 60) -> DataFrame:
    """Bars over the first copy of every trade, opened and closed in the order of trade time and id."""
    kept = ["event_ts", "price", "qty", "is_buyer_maker"]
    once = (trades.withColumn("akey", arrival_key()).groupBy("symbol", "trade_id")
            .agg(*[F.min_by(c, "akey").alias(c) for c in kept]))
    ordered = once.withColumn("akey", trade_order()).withColumn("minute", floor_time("event_ts", width_s))
    return bar_ops.finish_bars(bar_ops.partial_bars(ordered))


def compare_restated(raw: DataFrame, stream: DataFrame, restated: DataFrame) -> DataFrame:
    """Verdicts of the stream's and the restated bar per minute that has a candle and a restated bar.

    ``stream`` and ``restated`` are typed bars.  Minutes from the stream's
    newest one on may still be filling and are left out.
    """
    newest = stream.agg(F.max("minute")).scalar()
    candles = raw.where(F.col("minute") < newest).select(
        "symbol", "minute", F.col("trades").alias("batch_trades"), F.col("open").alias("batch_open"), F.col("close").alias("batch_close"))
    new = restated.select("symbol", "minute", F.col("trades").alias("restated_trades"), F.col("open").alias("restated_open"),
                          F.col("close").alias("restated_close"), F.col("volume").alias("restated_volume"))
    old = stream.select("symbol", "minute", F.col("trades").alias("written_trades"), F.col("open").alias("written_open"),
                        F.col("close").alias("written_close"))
    paired = candles.join(new, ["symbol", "minute"]).join(old, ["symbol", "minute"], "left")

    def judged(rows: DataFrame, bar: str, name: str) -> DataFrame:
        matches = {f"{side}_matches": F.col(f"batch_{side}") == F.col(f"{bar}_{side}") for side in ("open", "close")}
        result = F.when(F.col(f"{bar}_trades").isNotNull(), verdict())
        return (rows.withColumn("stream_trades", F.col(f"{bar}_trades")).withColumns(matches).withColumn(name, result)
                .drop("stream_trades", *matches))

    return judged(judged(paired, "written", "verdict_before"), "restated", "verdict_after").select(
        "symbol", "minute", "batch_trades", F.col("written_trades").alias("stream_trades"), "restated_trades", "restated_open",
        "restated_close", "restated_volume", "verdict_before", "verdict_after")
