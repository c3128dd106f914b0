"""Reports for people who trade with or run the warehouse: markets, liquidity, gaps, restated bars and the choice of pairs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import utc_instant
from tickloom.operators import candles, gaps, health, listing_audit, market, restate, selection, series
from tickloom.operators.reconcile import type_stream_bars
from tickloom.plans.landed import AS_OF, Landed
from tickloom.plans.stream import live_24h_ticker
from tickloom.sources.trades import valid_trades


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """The market report of every pair and day."""
    w = Landed(spark, root)
    return market.daily_market_summary(w.fact, w.dim_symbol)


def liquidity_by_session(spark: SparkSession, root: str) -> DataFrame:
    """When each pair is liquid: sessions, overlap hours, weekends."""
    w = Landed(spark, root)
    return market.liquidity_by_session(w.fact, w.dim_date, w.dim_time)


def explain_stream_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch the stream missed, what was lost in it and which services failed meanwhile."""
    w = Landed(spark, root)
    checks = health.heartbeat_health(w.table("heartbeat_log"), w.table("health_policy"))
    bars = w.materialize(w.stream_bars.select("symbol", "minute"), "stream_minutes")
    found = w.materialize(gaps.stream_gaps(w.raw, bars), "gaps")
    return gaps.with_readings(found, checks)


def restate_stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """Which disagreements with the candles vanish once late and repeated trades are put right.

    All restated bars are kept as a table of their own; the stream's bars stay as written.
    """
    w = Landed(spark, root)
    restated = w.materialize(type_stream_bars(restate.restated_bars(w.trades)), "restated_bars")
    written = w.materialize(w.raw_stream_bars, "stream_bars")
    return restate.compare_restated(w.raw, written, restated)


def universe_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which pairs to track from now on, beside those tracked now."""
    w = Landed(spark, root)
    ticker = live_24h_ticker(spark, root)
    # Copies of a message do not move a pair's price range, so they need not be dropped here.
    return selection.universe_selection(w.materialize(w.listings, "listings"), w.universe, ticker, valid_trades(w.messages))


def current_minute_series(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every pair's minutes as known at ``as_of``, without gaps: candles first, then bars, then carried prices."""
    w = Landed(spark, root)
    official = candles.type_candles(candles.dedupe_candles(w.pages.where(F.col("fetched_at") <= utc_instant(as_of))))
    return series.minute_series(official, w.bars_of(w.trades.where(F.col("arrived_at") <= utc_instant(as_of))))


def symbol_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the symbol history whose steps or status real trades contradict."""
    w = Landed(spark, root)
    return listing_audit.symbol_history_audit(w.materialize(w.versions, "versions"), w.trades)
