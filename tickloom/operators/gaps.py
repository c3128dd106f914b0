"""Stretches of traded minutes that the stream missed, and what the services' heartbeats say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_S = 3600
# The last minute itself and the interval between two checks.
CHECK_REACH_S = 360


def stream_gaps(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Longest runs of a symbol's traded minutes without a bar, up to the stream's newest minute.

    Minutes without trades or without a candle neither end a gap nor count.
    Rows of one gap share the number of captured minutes before them.
    """
    captured = bars.select("symbol", "minute", F.lit(True).alias("captured"))
    alive = bars.select("minute").distinct().withColumn("alive", F.lit(True))
    traded = raw.where((F.col("trades") > 0) & (F.col("minute") < bars.agg(F.max("minute")).scalar())).select("symbol", "minute", "trades")
    seen = traded.join(captured, ["symbol", "minute"], "left")
    before = F.count("captured").over(Window.partitionBy("symbol").orderBy("minute"))
    missed = seen.withColumn("gap", before).where("captured is null").join(alive, "minute", "left")
    return missed.groupBy("symbol", "gap").agg(
        F.min("minute").alias("gap_start"), F.max("minute").alias("gap_end"), F.count(F.lit(1)).alias("minutes_missing"),
        F.sum("trades").cast("bigint").alias("trades_missed"), F.count_if(F.col("alive").isNull()).alias("feed_silent_minutes")).drop("gap")


def with_readings(gaps: DataFrame, checks: DataFrame) -> DataFrame:
    """Adds the number of heartbeat readings during each gap and the services that failed in them.

    Gaps and readings meet by the hour: a gap is repeated for each hour it
    touches, a reading lies in one, so no gap is compared with readings of
    other times.
    """
    hour = F.floor(F.unix_seconds("checked_at") / HOUR_S)
    end = F.unix_seconds("gap_end") + CHECK_REACH_S
    spans = gaps.select("symbol", "gap_start", "gap_end", F.explode(F.sequence(
        F.floor(F.unix_seconds("gap_start") / HOUR_S), F.floor((end - 1) / HOUR_S))).alias("hour"))
    during = (F.col("checked_at") >= F.col("gap_start")) & (F.unix_micros("checked_at") < (F.unix_seconds("gap_end") + CHECK_REACH_S) * 1_000_000)
    found = (spans.join(checks.select("checked_at", "service", "status", hour.alias("hour")), "hour").where(during)
             .groupBy("symbol", "gap_start").agg(
                 F.count(F.lit(1)).alias("readings"),
                 F.sort_array(F.collect_set(F.when(F.col("status") != "ok", F.col("service")))).alias("failing_services")))
    return gaps.join(found, ["symbol", "gap_start"], "left").select(
        *gaps.columns, F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("failing_services", F.array().cast("array<string>")).alias("failing_services"))
