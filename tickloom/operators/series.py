"""One series of minutes per pair without gaps, from official candles, stream bars and carried prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.schemas import DEC

PRICES = ["open", "high", "low", "close"]
AMOUNTS = ["volume", "quote_volume", "trades"]


def minute_series(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Every minute of each symbol from its first to its last candle or bar, and where its values come from.

    A candle wins over a bar of the same minute.  A minute with neither carries
    the close before it and has no volume; each row fills the gap behind it, so
    a gap needs no table of all minutes.  One symbol's minutes are ordered in one
    task: half a million narrow rows a year.
    """
    def typed(rows: DataFrame, source: str, order: int) -> DataFrame:
        return rows.select("symbol", "minute", F.lit(order).alias("order"), F.lit(source).alias("source"),
                           *[F.col(c).cast("bigint" if c == "trades" else DEC).alias(c) for c in PRICES + AMOUNTS])

    values = ["source", *PRICES, *AMOUNTS]
    known = (typed(candles, "official", 0).unionByName(typed(bars, "stream", 1)).groupBy("symbol", "minute")
             .agg(F.min_by(F.struct(*values), "order").alias("v")).select("symbol", "minute", "v.*"))
    following = F.lead("minute").over(Window.partitionBy("symbol").orderBy("minute"))
    step = F.expr("INTERVAL 1 MINUTE")
    filled = (known.withColumn("until", F.coalesce(following - step, "minute"))
              .withColumn("at", F.explode(F.sequence("minute", "until", step))))
    is_known = F.col("at") == F.col("minute")
    return filled.select(
        "symbol", F.col("at").alias("minute"), F.when(is_known, F.col("source")).otherwise("carried").alias("source"),
        *[F.when(is_known, F.col(c)).otherwise(F.col("close")).alias(c) for c in PRICES],
        *[F.when(is_known, F.col(c)).otherwise(0).cast("bigint" if c == "trades" else DEC).alias(c) for c in AMOUNTS])
