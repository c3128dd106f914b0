"""Star schema: staging keys and measures, date/time/symbol dimensions and the minute fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import utc_instant

from tickloom.functions.columns import (date_key, exact_difference, md5_text, minute_key, padded_name,
                                        ratio)
from tickloom.schemas import MEASURES

MEASURE_COLUMNS = ["vwap", "taker_buy_ratio", "change_abs", "change_pct", "range_abs", "is_empty_minute"]

FACT_COLUMNS = ["symbol_key", "symbol_version_key", "date_key", "minute_key", "symbol", "minute",
                "open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_base", "taker_quote"] \
    + MEASURE_COLUMNS + ["loaded_at"]


def stage_keys(raw: DataFrame) -> DataFrame:
    """Adds integer ``date_key`` (YYYYMMDD) and ``minute_key`` (UTC minute of day)."""
    return raw.withColumn("date_key", date_key("dt")).withColumn("minute_key", minute_key("minute"))


def candle_measures(raw: DataFrame) -> DataFrame:
    """Adds VWAP, taker buy ratio, change, change fraction, range and the empty-minute flag.

    Differences are computed on narrowed operands so all 12 fractional digits
    survive; ratios are doubles and NULL unless the denominator is positive.
    """
    return raw.select(
        "*",
        ratio("quote_volume", "volume").alias("vwap"),
        ratio("taker_base", "volume").alias("taker_buy_ratio"),
        exact_difference("close", "open").alias("change_abs"),
        ratio(exact_difference("close", "open"), "open").alias("change_pct"),
        exact_difference("high", "low").alias("range_abs"),
        (F.col("trades") == 0).alias("is_empty_minute"))


def dim_date(raw: DataFrame) -> DataFrame:
    """One row per observed date (no generated calendar)."""
    d = F.col("date")
    return (raw.select(F.col("dt").alias("date")).distinct()
            .select(date_key("date").alias("date_key"), "date",
                    F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day_of_month"), F.weekofyear(d).alias("iso_week"),
                    (F.weekday(d) + 1).alias("iso_day_of_week"),
                    padded_name(d, "EEEE").alias("day_name"), padded_name(d, "MMMM").alias("month_name"),
                    (F.weekday(d) >= 5).alias("is_weekend"),
                    (F.dayofmonth(d) == 1).alias("is_month_start"),
                    (d == F.last_day(d)).alias("is_month_end")))


def dim_time(spark) -> DataFrame:
    """The 1440 minutes of a UTC day with trading session labels.

    Sessions: asia for hours 0-7, europe 8-15, americas otherwise; the overlap
    hours are 13 to 16 inclusive.
    """
    m = F.col("id")
    hour = (m / 60).cast("int")
    minute_of_hour = (m % 60).cast("int")
    return spark.range(1440).select(
        m.cast("int").alias("minute_key"), hour.alias("hour_utc"), minute_of_hour.alias("minute_of_hour"),
        F.format_string("%02d:%02d", hour, minute_of_hour).alias("time_utc"),
        F.when(hour <= 7, "asia").when(hour <= 15, "europe").otherwise("americas").alias("session"),
        hour.between(13, 16).alias("is_overlap_hour"),
        (minute_of_hour == 0).alias("is_hour_start"))


def symbol_activity(raw: DataFrame) -> DataFrame:
    """Lifetime activity per symbol over the staged candles, empty minutes included."""
    return raw.groupBy("symbol").agg(
        F.min("dt").alias("first_seen_date"), F.max("dt").alias("last_seen_date"),
        F.countDistinct("dt").alias("days_observed"),
        F.sum("trades").cast("bigint").alias("lifetime_trades"),
        F.sum("quote_volume").cast("decimal(38,12)").alias("lifetime_quote_volume"))


ACTIVITY_COLUMNS = ["first_seen_date", "last_seen_date", "days_observed", "lifetime_trades",
                    "lifetime_quote_volume", "is_stale"]


def dim_symbol(versions: DataFrame, activity: DataFrame, raw: DataFrame) -> DataFrame:
    """Versions with surrogate keys; lifetime activity and staleness on current versions only.

    ``is_stale`` compares a symbol's last seen date with the newest date of any
    symbol in ``raw`` (a scalar subquery).
    """
    newest = raw.agg(F.max("dt")).scalar()
    j = versions.join(activity, "symbol", "left")
    cur = F.col("is_current")
    activity_cols = [F.when(cur, F.col(c)).alias(c) for c in ACTIVITY_COLUMNS[:-1]]
    stale = F.when(cur, F.col("last_seen_date") < newest).alias("is_stale")
    return j.select(
        *versions.columns,
        md5_text("symbol").alias("symbol_key"),
        md5_text("symbol", F.lit("-"), F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss")).alias(
            "symbol_version_key"),
        *activity_cols, stale)


def build_fact(raw: DataFrame, dim: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Point-in-time join of staged candles to the symbol version valid at the candle's minute.

    ``loaded_at`` stamps every row; without it the raw rows' own ``loaded_at`` is kept.

    Equi-join on symbol with the validity range as a residual condition; the
    dimension is small, so adaptive execution broadcasts it and the candles are
    never shuffled for this join.
    """
    staged = candle_measures(stage_keys(raw))
    d = dim.select(F.col("symbol").alias("_d_symbol"), "valid_from", "valid_to", "symbol_key",
                   "symbol_version_key")
    cond = ((staged["symbol"] == d["_d_symbol"]) & (staged["minute"] >= d["valid_from"])
            & (d["valid_to"].isNull() | (staged["minute"] < d["valid_to"])))
    j = staged.join(d, cond, "inner")
    stamp = F.col("loaded_at") if loaded_at is None else utc_instant(loaded_at).alias("loaded_at")
    return j.select(*[c for c in FACT_COLUMNS if c != "loaded_at"], stamp)


def rows_since_last_load(raw: DataFrame, loads: DataFrame, source_target: str = "klines_1m",
                         fact_target: str = "fact_ohlcv_1m") -> DataFrame:
    """Raw rows loaded after the fact's last successful load, including reloaded old dates.

    Each raw row carries the latest successful load time of its date; the
    high-water mark is the fact's latest successful load (NULL selects all).
    """
    ok = loads.where(F.col("status") == "success")
    stamps = ok.where(F.col("target") == source_target).groupBy("dt").agg(F.max("loaded_at").alias("loaded_at"))
    mark = ok.where(F.col("target") == fact_target).agg(F.max("loaded_at")).scalar()
    source = raw.join(stamps, "dt")
    return source.where(mark.isNull() | (F.col("loaded_at") > mark))


__all__ = ["stage_keys", "candle_measures", "dim_date", "dim_time", "symbol_activity", "dim_symbol",
           "build_fact", "rows_since_last_load", "MEASURES"]
