"""Market reports from the star schema: a daily summary per pair and liquidity by trading session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.schemas import DEC


def daily_market_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Price, change, volatility and volume per symbol and day, and the symbol's place among its quote asset.

    Returns of successive minutes stay within a day, so the minutes are sorted
    by symbol-day (at most 1440 rows); only the daily rows are then compared
    across days and symbols.  A return needs both closes above 0.
    """
    dt = F.to_date("minute")
    preceding = F.lag("close").over(Window.partitionBy("symbol", "dt").orderBy("minute"))
    step = F.when((F.col("close") > 0) & (F.col("preceding") > 0), F.log(F.col("close").cast("double") / F.col("preceding").cast("double")))
    days = (fact.withColumn("dt", dt).withColumn("preceding", preceding).groupBy("symbol", "dt").agg(
        F.min("symbol_version_key").alias("symbol_version_key"),
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), F.sum("volume").cast(DEC).alias("volume"),
        F.sum("quote_volume").cast(DEC).alias("quote_volume"), F.sum("trades").cast("bigint").alias("trades"),
        F.sqrt(F.coalesce(F.sum(step * step), F.lit(0.0))).alias("volatility")))
    quoted = days.join(dim.select("symbol_version_key", "quote_asset"), "symbol_version_key", "left")
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("dt"))
    peers = Window.partitionBy("dt", "quote_asset")
    place = F.rank().over(peers.orderBy(F.col("quote_volume").desc())).cast("bigint")
    known = F.col("quote_asset").isNotNull()
    return quoted.withColumn("before", before).withColumn("total", F.sum("quote_volume").over(peers)).select(
        "symbol", "dt", "quote_asset", "open", "high", "low", "close", "volume", "quote_volume", "trades",
        (ratio("close", "before") - 1).alias("change_pct"), "volatility",
        F.when(known & (F.col("total") != 0), F.col("quote_volume").cast("double") / F.col("total").cast("double")).alias("volume_share"),
        F.when(known, place).alias("volume_rank"))


def liquidity_by_session(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Liquidity per symbol, weekend, session and overlap hour, also relative to the symbol's average.

    The fact is aggregated once; a symbol's totals are summed from its groups,
    of which there are at most ten.
    """
    keys = ["symbol", "is_weekend", "session", "is_overlap_hour"]
    groups = (fact.join(dim_date.select("date_key", "is_weekend"), "date_key").join(
        dim_time.select("minute_key", "session", "is_overlap_hour"), "minute_key").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("minutes"), F.count_if(F.col("trades") == 0).alias("empty_minutes"),
        F.sum("trades").cast("bigint").alias("trades"), F.sum("quote_volume").cast(DEC).alias("quote_volume")))
    of_symbol = Window.partitionBy("symbol")
    per_minute = F.col("quote_volume").cast("double") / F.col("minutes")
    average = F.sum("quote_volume").over(of_symbol).cast("double") / F.sum("minutes").over(of_symbol)
    return (groups.withColumn("quote_per_minute", per_minute).withColumn("average", average)
            .withColumn("relative_liquidity", F.when(F.col("average") != 0, F.col("quote_per_minute") / F.col("average"))).drop("average"))
