"""Do real trades contradict the versioned symbol history?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import arrival_key
from tickloom.operators.broadcasts import broadcast_if_small


def symbol_history_audit(versions: DataFrame, trades: DataFrame) -> DataFrame:
    """Per version its trades and how many break its price step, its size step or its trading status.

    Repeated trades count once, by their first copy.  A trade is matched to the
    version valid at its time; versions are few, so they are broadcast after a
    count and the trades stay where they are.
    """
    key = ["symbol", "valid_from"]
    once = (trades.withColumn("akey", arrival_key()).groupBy("symbol", "trade_id")
            .agg(*[F.min_by(c, "akey").alias(c) for c in ("event_ts", "price", "qty")]))
    open_ = F.coalesce((F.col("status") == "TRADING") & F.col("spot_trading_allowed"), F.lit(False))
    rules = versions.select(*key, "valid_to", "tick_size", "step_size", open_.alias("open"))
    valid = (F.col("event_ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("event_ts") < F.col("valid_to")))
    off = lambda value, step: F.when(F.col(step) > 0, F.try_mod(F.col(value), F.col(step)) != 0).otherwise(False)
    judged = once.join(broadcast_if_small(rules), "symbol").where(valid).select(
        *key, "event_ts", off("price", "tick_size").alias("off_tick"), off("qty", "step_size").alias("off_step"), (~F.col("open")).alias("not_open"))
    faults = ["off_tick", "off_step", "not_open"]
    counted = judged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("trades"), *[F.count_if(c).alias(c) for c in faults],
        F.min(F.when(F.col("off_tick") | F.col("off_step") | F.col("not_open"), F.col("event_ts"))).alias("first_conflict_at"))
    return versions.select(*key, "status").join(counted, key, "left").select(
        *key, "status", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["trades", *faults]], "first_conflict_at")
