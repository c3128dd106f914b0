"""Which pairs to track: the most traded ones that are open, listed for long enough and not pegged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.schemas import NOTIONAL

TRACKED_PAIRS = 20
QUOTE_ASSET = "USDX"


def universe_selection(listings: DataFrame, tracked: DataFrame, ticker: DataFrame, trades: DataFrame,
                       most: int = TRACKED_PAIRS, quote_asset: str = QUOTE_ASSET) -> DataFrame:
    """Every known pair with the first reason against tracking it, or ``chosen``.

    ``listings`` are the daily listings, ``tracked`` the pairs tracked now and
    ``ticker`` the 24-hour ticker.  A pair is pegged when its dearest trade lies
    less than 1 % above its cheapest.  Only the pairs left after all other tests
    are ranked by volume: one narrow row each, so one task can order them.
    """
    def on(date) -> DataFrame:
        return listings.where(F.col("snapshot_date") == listings.agg(date("snapshot_date")).scalar())

    newest = on(F.max).select("symbol", "status", "spot_trading_allowed", "quote_asset")
    known = {"old_enough": on(F.min).select("symbol"), "tracked": tracked.select("symbol")}
    range_ = trades.groupBy("symbol").agg((F.max("price") * 100 < F.min("price") * 101).alias("pegged"))
    pairs = newest.select("symbol").union(tracked.select("symbol")).union(ticker.select("symbol")).distinct()
    pairs = pairs.join(newest, "symbol", "left").join(ticker.select("symbol", "quote_volume"), "symbol", "left").join(range_, "symbol", "left")
    for name, symbols in known.items():
        pairs = pairs.join(symbols.distinct().withColumn(name, F.lit(True)), "symbol", "left")
    holds = lambda test: F.coalesce(test, F.lit(False))
    reason = (F.when(~holds((F.col("status") == "TRADING") & F.col("spot_trading_allowed")), "not_trading")
              .when(~holds(F.col("quote_asset") == quote_asset), "other_quote")
              .when(~holds(F.col("old_enough")), "too_new")
              .when(holds(F.col("pegged")), "pegged"))
    judged = pairs.select("symbol", holds(F.col("tracked")).alias("tracked"), reason.alias("reason"),
                          F.coalesce("quote_volume", F.lit(0)).cast(NOTIONAL).alias("quote_volume_24h"))
    place = F.row_number().over(Window.partitionBy(F.col("reason").isNull()).orderBy(F.desc("quote_volume_24h"), "symbol"))
    return (judged.withColumn("volume_rank", F.when(F.col("reason").isNull(), place).cast("bigint"))
            .select("symbol", "tracked", "quote_volume_24h",
                    F.coalesce("reason", F.when(F.col("volume_rank") <= most, "chosen").otherwise("outranked")).alias("outcome"), "volume_rank"))
