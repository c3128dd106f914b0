"""Reconcile the stream's bars with the exchange's candles, minute by minute and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import exact_difference
from tickloom.schemas import DEC

VERDICTS = ["exact", "boundary_mismatch", "stream_missed_trades", "stream_double_counted", "volume_only"]

RECONCILE_COLUMNS = ["symbol", "minute", "batch_trades", "stream_trades", "batch_volume", "stream_volume",
                     "batch_open", "stream_open", "batch_close", "stream_close", "batch_taker_base",
                     "stream_taker_base", "trade_count_diff", "volume_diff", "volume_diff_pct", "trade_diff_pct",
                     "open_matches", "close_matches"]


def type_stream_bars(bars: DataFrame) -> DataFrame:
    """Raw bars: measures as DECIMAL(38,12) (sums of products rounded half up), trades as int, dt added."""
    cols = ["open", "high", "low", "close", "volume", "quote_volume", "taker_base", "taker_quote"]
    return bars.select("symbol", "minute", F.to_date("minute").alias("dt"), F.col("trades").cast("int").alias("trades"),
                       "first_trade_id", "last_trade_id", *[F.col(c).cast(DEC).alias(c) for c in cols])


def reconcile_layers(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Pairs raw candles with raw stream bars on (symbol, minute) and measures the differences.

    The stream's single newest minute (over all symbols) may still be filling
    and is left out.  Both sides are keyed by (symbol, minute), so the join is
    a plain equi-join with no hot key.
    """
    newest = stream.agg(F.max("minute")).scalar()
    s = stream.where(F.col("minute") != newest).select(
        "symbol", "minute", F.col("trades").alias("stream_trades"), F.col("volume").alias("stream_volume"),
        F.col("open").alias("stream_open"), F.col("close").alias("stream_close"),
        F.col("taker_base").alias("stream_taker_base"))
    b = batch.select("symbol", "minute", F.col("trades").alias("batch_trades"), F.col("volume").alias("batch_volume"),
                     F.col("open").alias("batch_open"), F.col("close").alias("batch_close"),
                     F.col("taker_base").alias("batch_taker_base"))
    j = b.join(s, ["symbol", "minute"], "inner")
    trade_diff = (F.col("stream_trades") - F.col("batch_trades")).cast("int")
    volume_diff = exact_difference("stream_volume", "batch_volume")
    return j.select(
        "symbol", "minute", "batch_trades", "stream_trades", "batch_volume", "stream_volume", "batch_open",
        "stream_open", "batch_close", "stream_close", "batch_taker_base", "stream_taker_base",
        trade_diff.alias("trade_count_diff"), volume_diff.alias("volume_diff"),
        F.when(F.col("batch_volume") > 0, F.abs(volume_diff).cast("double") / F.col("batch_volume").cast("double"))
        .alias("volume_diff_pct"),
        F.when(F.col("batch_trades") > 0, F.abs(trade_diff).cast("double") / F.col("batch_trades").cast("double"))
        .alias("trade_diff_pct"),
        (F.col("batch_open") == F.col("stream_open")).alias("open_matches"),
        (F.col("batch_close") == F.col("stream_close")).alias("close_matches"))


def verdict(volume_tolerance=None):
    """First rule that holds: exact, boundary_mismatch, stream_missed_trades, stream_double_counted, volume_only.

    With a ``volume_tolerance`` (a fraction) an otherwise exact minute whose
    volume differs by more than it becomes volume_only.
    """
    same_count = F.col("stream_trades") == F.col("batch_trades")
    exact = same_count & F.col("open_matches") & F.col("close_matches")
    if volume_tolerance is not None:
        exact = exact & (F.coalesce(F.col("volume_diff_pct"), F.lit(0.0)) <= F.lit(float(volume_tolerance)))
    return (F.when(exact, "exact")
            .when(~F.col("open_matches") | ~F.col("close_matches"), "boundary_mismatch")
            .when(F.col("stream_trades") < F.col("batch_trades"), "stream_missed_trades")
            .when(F.col("stream_trades") > F.col("batch_trades"), "stream_double_counted")
            .otherwise("volume_only"))


def classify_verdict(paired: DataFrame, volume_tolerance=None) -> DataFrame:
    return paired.withColumn("verdict", verdict(volume_tolerance))


def stream_coverage(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per (dt, symbol) of the batch: minutes available, captured by the stream, missing, and coverage %.

    Both sides are aggregated before the join.  The percentage is rounded half
    up in integer arithmetic, exact for any count.
    """
    avail = batch.groupBy("dt", "symbol").agg(F.count(F.lit(1)).alias("minutes_available"))
    capt = (stream.withColumn("dt", F.to_date("minute")).groupBy("dt", "symbol")
            .agg(F.count(F.lit(1)).alias("minutes_captured")))
    j = avail.join(capt, ["dt", "symbol"], "left")
    captured = F.coalesce(F.col("minutes_captured"), F.lit(0)).cast("bigint")
    a = F.col("minutes_available")
    hundredths = F.floor((captured * 20000 + a) / (a * 2))
    pct = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")
    return j.select("dt", "symbol", a.alias("minutes_available"), captured.alias("minutes_captured"),
                    (a - captured).alias("minutes_missing"), pct.alias("coverage_pct"))


def verdict_counts(classified: DataFrame) -> DataFrame:
    """Minutes per (symbol, verdict): is the stream right?"""
    return classified.groupBy("symbol", "verdict").agg(F.count(F.lit(1)).alias("minutes"))


def mismatch_late_attribution(classified: DataFrame, late: DataFrame) -> DataFrame:
    """For each non-exact minute, the late trades the stream set aside for it and their quantity."""
    per_minute = late.groupBy("symbol", "minute").agg(F.count(F.lit(1)).alias("late_trades"),
                                                       F.sum("qty").cast(DEC).alias("late_qty"))
    off = classified.where(F.col("verdict") != "exact").select("symbol", "minute", "verdict")
    j = off.join(per_minute, ["symbol", "minute"], "left")
    return j.select("symbol", "minute", "verdict",
                    F.coalesce(F.col("late_trades"), F.lit(0)).cast("bigint").alias("late_trades"),
                    F.coalesce(F.col("late_qty"), F.lit(0).cast(DEC)).cast(DEC).alias("late_qty"))
