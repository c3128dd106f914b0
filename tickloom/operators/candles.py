"""Candle cleaning, typing and completeness accounting.

Clean candles are the newest fetch of each symbol-day, clipped to that UTC
day, one row per (symbol, minute) with the earliest (page, pos) winning.
Landed copies of a page are dropped first by an aggregate on the page key,
whose map-side partial step collapses copies inside each task, so a page
landed many times cannot pile up in one task.  The distinct pages are then
shuffled once by (symbol, dt); every later step (newest fetch, explode, clip,
de-duplication) runs inside those partitions because a hash partitioning on
(symbol, dt) also clusters (symbol, dt, open_time).  A symbol-day holds at
most 1440 candles per fetch, so no group can grow with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import exact_decimal, exact_int
from tickloom.schemas import MEASURES
from tickloom.sources.candles import explode_pages, decode_candle_pages

CLEAN_COLUMNS = ["symbol", "minute", "dt", "open_time", "trades"] + MEASURES
RAW_COLUMNS = ["symbol", "minute", "dt", "trades"] + MEASURES

MINUTES_PER_DAY = 1440

# Landed rows equal in these columns are copies of one page.
PAGE_KEY = ["symbol", "dt", "fetched_at", "page"]


def in_day(minute="minute", dt="dt"):
    """minute lies within [dt 00:00, next day 00:00) UTC."""
    day_start = F.to_timestamp(F.col(dt))
    return (F.col(minute) >= day_start) & (F.col(minute) < F.to_timestamp(F.date_add(F.col(dt), 1)))


def clip_to_day(candles: DataFrame) -> DataFrame:
    """Rows whose minute lies inside their requested UTC day; nothing else changes."""
    return candles.where(in_day())


def dedupe_candles(pages: DataFrame) -> DataFrame:
    """Clean candles from landed pages (see module doc)."""
    by_day = Window.partitionBy("symbol", "dt")
    distinct_pages = pages.dropDuplicates(PAGE_KEY)
    newest = (distinct_pages.repartition("symbol", "dt")
              .withColumn("_newest", F.max("fetched_at").over(by_day))
              .where(F.col("fetched_at") == F.col("_newest"))
              .drop("_newest"))
    candles = clip_to_day(explode_pages(newest))
    first = Window.partitionBy("symbol", "dt", "open_time").orderBy("page", "pos")
    return (candles.withColumn("_rank", F.row_number().over(first))
            .where("_rank = 1")
            .select(*CLEAN_COLUMNS))


def type_candles(clean: DataFrame) -> DataFrame:
    """Raw candles: measures as exact DECIMAL(38,12), trades as int; a bad value fails the job."""
    cols = [F.col("symbol"), F.col("minute"), F.col("dt"),
            exact_int("trades", "int", "trades").alias("trades")]
    cols += [exact_decimal(m, 38, 12, m).alias(m) for m in MEASURES]
    return clean.select(*cols)


def expected_minutes(dt_col, as_of: _dt.datetime):
    """1440 for a date before as_of's date, minutes elapsed since midnight on it, 0 after."""
    as_of_date = as_of.date()
    elapsed = as_of.hour * 60 + as_of.minute
    d = F.col(dt_col) if isinstance(dt_col, str) else dt_col
    return (F.when(d < F.lit(as_of_date), F.lit(MINUTES_PER_DAY))
            .when(d == F.lit(as_of_date), F.lit(elapsed))
            .otherwise(F.lit(0))).cast("int")


def day_cells(symbols: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every symbol crossed with every date of [start, end], generated per symbol row."""
    return symbols.select("symbol", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt"))


def summarise_days(clean: DataFrame, cells: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per cell: rows, expected minutes, first and last minute, completeness and missing minutes."""
    counts = clean.groupBy("symbol", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"))
    joined = cells.select("symbol", "dt").join(counts, ["symbol", "dt"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    expected = expected_minutes("dt", as_of)
    return joined.select(
        "symbol", "dt", rows.alias("rows"), expected.alias("expected"),
        "first_minute", "last_minute",
        (rows == expected).alias("complete"),
        (expected - rows).cast("bigint").alias("missing"))


def completeness_gate(summary: DataFrame, threshold_pct: int = 99) -> DataFrame:
    """Pass or fail each date: a cell below ``threshold_pct`` % of expected minutes fails its date.

    The comparison is done in integers (rows * 100 < threshold * expected) so
    1426 of 1440 passes and 1425 fails at 99 %.
    """
    damaged = (F.col("expected") > 0) & (F.col("rows") * 100 < F.col("expected") * threshold_pct)
    return (summary.groupBy("dt")
            .agg(F.max(F.col("expected")).alias("_max_expected"),
                 F.count_if(damaged).alias("_damaged"),
                 F.count_if(F.col("rows") > 0).alias("symbols"),
                 F.sum("rows").cast("bigint").alias("rows"),
                 F.sort_array(F.collect_list(F.when(damaged, F.col("symbol")))).alias("damaged"))
            .where(F.col("_max_expected") > 0)
            .select("dt", (F.col("_damaged") == 0).alias("passed"), "symbols", "rows", "damaged"))


def load_census(raw: DataFrame) -> DataFrame:
    """Dates held by a table with distinct symbols and rows per date."""
    return raw.groupBy("dt").agg(F.countDistinct("symbol").alias("symbols"),
                                 F.count(F.lit(1)).alias("rows"))


def symbol_extent(clean: DataFrame) -> DataFrame:
    """Minute count and first and last minute per symbol."""
    return clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("minutes"),
                                       F.min("minute").alias("first_minute"),
                                       F.max("minute").alias("last_minute"))


def pending_days(clean: DataFrame, loads: DataFrame, expected_symbols=None,
                 force: bool = False, allow_partial: bool = False, target: str = "klines_1m") -> DataFrame:
    """Label each landed date loaded, pending (all expected symbols present) or incomplete.

    ``expected_symbols`` defaults to the distinct symbols over all dates (a
    scalar subquery); ``force`` ignores earlier loads and ``allow_partial`` the count.
    """
    per_day = clean.groupBy("dt").agg(F.countDistinct("symbol").alias("symbols"))
    if expected_symbols is None:
        expected = clean.agg(F.countDistinct("symbol")).scalar()
    else:
        expected = F.lit(expected_symbols)
    loaded = (loads.where((F.col("target") == target) & (F.col("status") == "success"))
              .select("dt").distinct().withColumn("_loaded", F.lit(True)))
    j = per_day.join(loaded, "dt", "left")
    is_loaded = F.coalesce(F.col("_loaded"), F.lit(False)) & F.lit(not force)
    complete = F.lit(True) if allow_partial else (F.col("symbols") == expected)
    label = F.when(is_loaded, "loaded").when(complete, "pending").otherwise("incomplete")
    return j.select("dt", F.col("symbols").cast("bigint").alias("symbols"), label.alias("label"))


def backfill_cells(symbols: DataFrame, start: _dt.date, end: _dt.date, existing: DataFrame,
                   force: bool = False) -> DataFrame:
    """Symbol-days of [start, end] that ``existing`` (symbol, dt) lacks; all of them with ``force``."""
    cells = day_cells(symbols, start, end)
    if force:
        return cells
    present = existing.select("symbol", "dt").distinct()
    return cells.join(present, ["symbol", "dt"], "left_anti")


__all__ = ["clip_to_day", "dedupe_candles", "type_candles", "summarise_days", "completeness_gate",
           "load_census", "symbol_extent", "pending_days", "backfill_cells", "decode_candle_pages",
           "day_cells", "expected_minutes"]
