"""Late trades: the stream's lateness rule, evaluated exactly over a stored trade log.

The stream keeps one watermark over all symbols: the greatest event time of
the valid trades received so far, in arrival order.  A trade is late when its
window end is at or before that watermark minus the grace period.  The rule is
evaluated without a global sort:

A trade y with event time e closes every window whose start is at most
``floor(e - width - grace)`` (call it c(y)).  A trade x in window m is late
exactly when some trade y arrived no later than x with c(y) >= m.  So for every
window m we need M(m) = min arrival key over trades with c(y) >= m, and x is
late iff M(m) <= key(x).  M is a suffix minimum over windows: one aggregate per
window (map-side combined, so a hot window costs nothing extra), then a
two-level running minimum (within a day, then across days).  The window table
grows with the time span, not with the number of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import (MICROS_PER_DAY, MICROS_PER_SECOND, arrival_key, arrival_time_of_key,
                                       floor_time)
from tickloom.operators.bars import with_order
from tickloom.operators.broadcasts import hint_small

LATE_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "minute", "trade_id", "price", "qty",
                "event_time_ms", "lateness_s"]

# Any arrival key is >= 0, so -1 marks windows already closed before a batch.
_BEFORE_ALL = -1


def closing_keys(ordered: DataFrame, width_s: int = 60, grace_s: int = 5,
                 prior_watermark=None, with_event: bool = False, keep=None) -> DataFrame:
    """Per window start w: ``close_key`` = min arrival key of the trades that close window w or later.

    ``prior_watermark`` (microseconds since the epoch) marks windows already closed before the
    first trade of ``ordered``, as in a micro-batch that continues a stream.
    With ``with_event`` the result also has ``close_event_ts``, the event time
    of the trade holding ``close_key``: the watermark at the moment the window
    closed, carried through the same suffix minimum with ``min_by``.

    ``keep(df, name)``, when given, stores the per-window minima (a table
    bounded by the time span) and returns them read back; the in-day and
    per-day branches then read that table instead of aggregating the trades
    twice.  Its rows are counted, so that joins with trades can broadcast the
    result instead of moving and sorting the trades.  Batch jobs pass a
    function writing under their checkpoint folder.
    """
    lag = (width_s + grace_s) * MICROS_PER_SECOND
    width = width_s * MICROS_PER_SECOND
    closes = F.unix_micros("event_ts") - F.lit(lag)
    closes_start = closes - F.pmod(closes, F.lit(width))
    no_event = F.lit(None).cast("timestamp")
    # The trades of a minute close at most a few windows: they are combined before each becomes two rows.
    closers = ordered.groupBy(F.unix_micros("minute").alias("m"), closes_start.alias("c")).agg(
        F.min("akey").alias("k"), (F.min_by("event_ts", "akey") if with_event else no_event).alias("e"))
    pairs = closers.select(F.explode(F.array(
        F.struct(F.col("m").alias("w"), F.lit(None).cast("decimal(38,0)").alias("k"), no_event.alias("e")),
        F.struct(F.col("c").alias("w"), F.col("k"), F.col("e")))).alias("p"))
    per_window = pairs.groupBy(F.col("p.w").alias("w")).agg(F.min("p.k").alias("k"),
                                                            F.min_by("p.e", "p.k").alias("e"))
    if prior_watermark is not None:
        spark = ordered.sparkSession
        c = prior_watermark - lag
        c -= c % width
        per_window = per_window.unionByName(
            spark.createDataFrame([(c,)], "w bigint").select(
                "w", F.lit(_BEFORE_ALL).cast("decimal(38,0)").alias("k"), no_event.alias("e")))
        per_window = per_window.groupBy("w").agg(F.min("k").alias("k"), F.min_by("e", "k").alias("e"))
    day = F.floor(F.col("w") / F.lit(MICROS_PER_DAY))
    per_window = per_window.withColumn("d", day)
    if keep is not None:
        per_window = keep(per_window, "window_minima")
    within = Window.partitionBy("d").orderBy(F.col("w").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per_day = per_window.groupBy("d").agg(F.min("k").alias("dk"), F.min_by("e", "k").alias("de"))
    later_days = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("d", F.min("dk").over(later_days).alias("later"),
                             F.min_by("de", "dk").over(later_days).alias("later_e"))
    out = [F.timestamp_micros("w").alias("minute"), F.least("inday", "later").alias("close_key")]
    if with_event:
        from_day = F.col("later").isNotNull() & (F.col("inday").isNull() | (F.col("later") < F.col("inday")))
        out.append(F.when(from_day, F.col("later_e")).otherwise(F.col("inday_e")).alias("close_event_ts"))
    keys = (per_window.select("w", "d", F.min("k").over(within).alias("inday"),
                              F.min_by("e", "k").over(within).alias("inday_e"))
            .join(per_day, "d")
            .select(*out))
    return keys if keep is None else hint_small(keys, per_window.count())


def flag_late(trades: DataFrame, width_s: int = 60, grace_s: int = 5, prior_watermark=None,
              with_event: bool = False, keep=None) -> DataFrame:
    """Trades with ``akey``, ``minute``, ``close_key`` and ``late`` (and ``close_event_ts`` with ``with_event``)."""
    return mark_late(with_order(trades, width_s), width_s, grace_s, prior_watermark, with_event, keep)


def mark_late(ordered: DataFrame, width_s: int = 60, grace_s: int = 5, prior_watermark=None,
              with_event: bool = False, keep=None) -> DataFrame:
    """``flag_late`` of trades that have ``akey`` and ``minute``."""
    keys = closing_keys(ordered, width_s, grace_s, prior_watermark, with_event, keep)
    j = ordered.join(keys, "minute", "left")
    return j.withColumn("late", F.coalesce(F.col("close_key") <= F.col("akey"), F.lit(False)))


def late_rows(flagged: DataFrame) -> DataFrame:
    """The side output of late trades with their lateness (arrival minus event time)."""
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / F.lit(float(MICROS_PER_SECOND))
    return flagged.where("late").select(
        "kafka_partition", "kafka_offset", "symbol", "minute", "trade_id", "price", "qty",
        F.unix_millis("event_ts").alias("event_time_ms"), lateness.alias("lateness_s"))


def late_by_window(flagged: DataFrame, width_s: int = 60) -> DataFrame:
    """Late trades per symbol and window with the watermark that closed the window.

    ``flagged`` comes from ``flag_late(..., with_event=True)``.  ``closed_at``
    is the arrival of the first trade that closed the window and
    ``closing_watermark`` its event time (the watermark from then on was at
    least that); ``closed_past_end_s`` is how far past the window end the
    watermark stood when it closed, the smallest grace period that would have
    kept the window open at that moment.  One aggregate per (symbol, window)
    with map-side combine; the closing columns depend on the window only.
    """
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / F.lit(float(MICROS_PER_SECOND))
    window_end_us = F.unix_micros("minute") + F.lit(width_s * MICROS_PER_SECOND)
    past_end = (F.unix_micros("closing_watermark") - window_end_us) / F.lit(float(MICROS_PER_SECOND))
    per = (flagged.where("late")
           .groupBy("symbol", "minute", arrival_time_of_key("close_key").alias("closed_at"),
                    F.col("close_event_ts").alias("closing_watermark"))
           .agg(F.count(F.lit(1)).alias("late_trades"),
                F.min("arrived_at").alias("first_late_arrival"),
                F.max("arrived_at").alias("last_late_arrival"),
                F.max(lateness).alias("max_lateness_s")))
    return per.select("symbol", "minute", "late_trades", "closed_at", "closing_watermark",
                      past_end.alias("closed_past_end_s"), "first_late_arrival", "last_late_arrival",
                      "max_lateness_s")


def label_late(trades: DataFrame, width_s: int = 60, grace_s: int = 5) -> DataFrame:
    """Late trades of a trade log in arrival order (all symbols share one watermark)."""
    return late_rows(flag_late(trades, width_s, grace_s))


def closed_bars_filter(trades: DataFrame, width_s: int = 60, grace_s: int = 5):
    """Condition on ``minute`` for windows closed by the final watermark (greatest event time of ``trades``)."""
    final = trades.agg(F.max("event_ts")).scalar()
    end = F.unix_micros("minute") + F.lit((width_s + grace_s) * MICROS_PER_SECOND)
    return end <= F.unix_micros(final)


__all__ = ["label_late", "flag_late", "late_rows", "late_by_window", "closing_keys", "closed_bars_filter", "arrival_key",
           "floor_time"]
