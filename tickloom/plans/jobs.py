"""Ready-to-run jobs over a warehouse root: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the landed tables (``trade_messages.parquet``,
``candle_pages.parquet``, ...).  Jobs that write (layers, raw tables, stream
outputs) write under a fresh folder inside the session's checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import bars as bar_ops
from tickloom.operators import candles as candle_ops
from tickloom.operators import health, history, instruments, marts, quality, reconcile, stream_stats
from tickloom.operators import lateness
from tickloom.operators.lateness import closing_keys
from tickloom.plans.landed import Landed
from tickloom.plans.warehouse import publish_if_passed
from tickloom.sources import trades as trade_source
from tickloom.sources.candles import explode_pages, PAGE_ID

# ---- trades ----------------------------------------------------------------------------------------


def decode_trades(spark: SparkSession, root: str) -> DataFrame:
    """Valid trades of the topic, one row per distinct message."""
    return Landed(spark, root).trades


def malformed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages that are not valid trades, body unchanged."""
    return trade_source.malformed_trades(Landed(spark, root).messages)


def route_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Frames with a data envelope, keyed by symbol."""
    return trade_source.route_envelopes(Landed(spark, root).messages)


def build_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute OHLCV bars from all decoded trades."""
    return bar_ops.build_bars(Landed(spark, root).trades, 60)


def hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-hour OHLCV bars (the window start is still called ``minute``)."""
    return bar_ops.build_bars(Landed(spark, root).trades, 3600)


def label_late(spark: SparkSession, root: str) -> DataFrame:
    """Trades that arrived after their one-minute window closed (5 s grace), with lateness."""
    return Landed(spark, root).late


def stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars the stream emits: closed windows of non-late trades (batch evaluation of the stream rule)."""
    return Landed(spark, root).stream_bars


def type_stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars of all trades cast to warehouse types."""
    return reconcile.type_stream_bars(bar_ops.build_bars(Landed(spark, root).trades, 60))


def duplicate_trade_ids(spark: SparkSession, root: str) -> DataFrame:
    """Trades delivered by more than one message."""
    return stream_stats.duplicate_trade_ids(Landed(spark, root).trades)


def late_trade_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: approximate lateness quantiles of late trades."""
    return stream_stats.lateness_quantiles(Landed(spark, root).late)


def stream_counters(spark: SparkSession, root: str) -> DataFrame:
    """Consumed, late and malformed messages and bars written."""
    w = Landed(spark, root)
    distinct = trade_source.message_validity(w.messages)
    return stream_stats.stream_counters(distinct, w.flagged, w.stream_bars)


def late_trades_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Late trades per symbol-minute with the watermark that closed the window, to size the grace period."""
    w = Landed(spark, root)
    flagged = lateness.flag_late(w.trades, w.width_s, w.grace_s, with_event=True, keep=w.materialize)
    return lateness.late_by_window(flagged, w.width_s)


def bar_emit_latency(spark: SparkSession, root: str) -> DataFrame:
    """For each emitted bar: when the trade that closed its window arrived, and the delay after the minute."""
    w = Landed(spark, root)
    keys = closing_keys(bar_ops.with_order(w.trades, w.width_s), w.width_s, w.grace_s, keep=w.materialize)
    return stream_stats.bar_emit_latency(keys, w.stream_bars, w.width_s)


# ---- candles ---------------------------------------------------------------------------------------


def decode_candle_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per candle of every distinct landed page."""
    return Landed(spark, root).decoded_candles


def clip_to_day(spark: SparkSession, root: str) -> DataFrame:
    """Decoded candles whose minute lies inside their requested day."""
    return candle_ops.clip_to_day(Landed(spark, root).decoded_candles).select(
        "symbol", "dt", "page", "fetched_at", "pos", "minute", "open", "close", "trades")


def dedupe_candles(spark: SparkSession, root: str) -> DataFrame:
    """Clean candles: newest fetch, clipped to the day, one row per symbol and minute."""
    return Landed(spark, root).clean


def type_candles(spark: SparkSession, root: str) -> DataFrame:
    """Raw candles: clean candles cast to warehouse decimals."""
    return Landed(spark, root).raw.select(*candle_ops.RAW_COLUMNS)


def summarise_days(spark: SparkSession, root: str) -> DataFrame:
    """Per active symbol and day of the run window: rows, expected minutes and completeness."""
    return Landed(spark, root).summary()


def symbol_day_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per active symbol and day: missing minutes, minutes repeated in the newest fetch and broken candles."""
    w = Landed(spark, root)
    clipped = candle_ops.clip_to_day(w.decoded_candles)
    return quality.symbol_day_quality(w.summary(), clipped, w.raw, quality.candle_predicates())


def completeness_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail each date of the run window at 99 % of expected minutes."""
    return candle_ops.completeness_gate(Landed(spark, root).summary())


def load_census(spark: SparkSession, root: str) -> DataFrame:
    """Dates of the raw candle table with distinct symbols and rows."""
    return candle_ops.load_census(Landed(spark, root).raw)


def symbol_extent(spark: SparkSession, root: str) -> DataFrame:
    """Minute count and first and last minute per symbol of the clean candles."""
    return candle_ops.symbol_extent(Landed(spark, root).clean)


def pending_days(spark: SparkSession, root: str) -> DataFrame:
    """Each clean-candle date labelled loaded, pending or incomplete."""
    w = Landed(spark, root)
    return candle_ops.pending_days(w.clean, w.table("load_history"))


def backfill_cells(spark: SparkSession, root: str, start: _dt.date = _dt.date(2026, 9, 10),
                   end: _dt.date = _dt.date(2026, 9, 20)) -> DataFrame:
    """Active symbol-days of a date range that the clean candles lack."""
    w = Landed(spark, root)
    return candle_ops.backfill_cells(w.active_symbols, start, end, w.clean)


# ---- instruments and history -----------------------------------------------------------------------


def flatten_instruments(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per listed pair and fetch."""
    return Landed(spark, root).flat_instruments


def active_universe(spark: SparkSession, root: str) -> DataFrame:
    """Configured pairs with their newest listing status and whether they are active; fails if none is."""
    return instruments.require_active(Landed(spark, root).active_report)


def mark_delisted(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshots of the universe with unlisted pairs marked DELISTED."""
    return Landed(spark, root).snapshots


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of the globally newest snapshot date."""
    return instruments.latest_snapshot(Landed(spark, root).snapshots).select(
        "snapshot_date", "symbol", "status", "quote_asset", "tick_size", "spot_trading_allowed")


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of symbol attributes over all daily snapshots."""
    return Landed(spark, root).history


def scd2_apply(spark: SparkSession, root: str, day: _dt.date = _dt.date(2026, 9, 19)) -> DataFrame:
    """History of the snapshots before ``day`` with the snapshot of ``day`` applied at its midnight."""
    w = Landed(spark, root)
    before = history.scd2_history(w.snapshots.where(F.col("snapshot_date") < F.lit(day)))
    today = w.snapshots.where(F.col("snapshot_date") == F.lit(day))
    return history.scd2_apply(before, today, _dt.datetime.combine(day, _dt.time()))


def backdate_versions(spark: SparkSession, root: str) -> DataFrame:
    """Symbol versions with the first version opened at 1970-01-01 and current rows flagged."""
    return Landed(spark, root).versions


def symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime activity per symbol over the raw candles."""
    return Landed(spark, root).activity


def dim_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The versioned symbol dimension."""
    return Landed(spark, root).dim_symbol


# ---- star schema -----------------------------------------------------------------------------------


def stage_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw candles with integer date and minute-of-day keys."""
    return marts.stage_keys(Landed(spark, root).raw).select("symbol", "minute", "close", "date_key", "minute_key")


def candle_measures(spark: SparkSession, root: str) -> DataFrame:
    """Derived per-candle measures."""
    return marts.candle_measures(Landed(spark, root).raw).select("symbol", "minute", *marts.MEASURE_COLUMNS)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of the observed candle dates."""
    return Landed(spark, root).dim_date


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """The minute fact joined point-in-time to the symbol dimension."""
    return Landed(spark, root).fact


def rows_since_last_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw candle rows loaded after the fact's last successful load."""
    w = Landed(spark, root)
    return marts.rows_since_last_load(w.raw, w.table("load_history")).select("symbol", "minute", "dt", "loaded_at")


# ---- reconciliation --------------------------------------------------------------------------------


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Raw candles paired with raw stream bars per symbol-minute, with their differences."""
    w = Landed(spark, root)
    return reconcile.reconcile_layers(w.raw, w.raw_stream_bars)


def classify_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per reconciled minute."""
    return Landed(spark, root).reconciled.select("symbol", "minute", "verdict")


def stream_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of batch minutes per day and symbol the stream captured."""
    w = Landed(spark, root)
    return reconcile.stream_coverage(w.raw, w.stream_bars)


def verdict_counts(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per symbol and verdict."""
    return reconcile.verdict_counts(Landed(spark, root).reconciled)


def mismatch_late_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Late trades set aside for each non-exact reconciled minute."""
    w = Landed(spark, root)
    return reconcile.mismatch_late_attribution(w.reconciled, w.late)


# ---- checks ----------------------------------------------------------------------------------------

DIM_SYMBOL_REQUIRED = ["symbol_version_key", "symbol_key", "symbol", "status", "valid_from", "quote_asset"]
ACCEPTED_QUOTE_ASSETS = ["USDX"]


def _check_not_null(w: Landed) -> DataFrame:
    return quality.check_not_null(w.dim_symbol, ["symbol", "valid_from"], DIM_SYMBOL_REQUIRED,
                                  exempt={"quote_asset": F.col("status") == "DELISTED"})


def _check_unique(w: Landed) -> DataFrame:
    clipped = candle_ops.clip_to_day(explode_pages(w.pages.dropDuplicates(PAGE_ID)))
    return quality.check_unique(clipped, ["symbol", "minute"])


def _check_accepted_values(w: Landed) -> DataFrame:
    return quality.check_accepted_values(w.snapshots, "quote_asset", ACCEPTED_QUOTE_ASSETS,
                                         ["snapshot_date", "symbol", "quote_asset"])


def _check_range(w: Landed) -> DataFrame:
    return quality.check_range(marts.candle_measures(w.raw), "taker_buy_ratio", 0, 1,
                               ["symbol", "minute", "taker_buy_ratio"])


def _check_expression(w: Landed) -> DataFrame:
    return quality.check_expression(w.raw, quality.candle_predicates(), ["symbol", "minute"])


def _check_relationship(w: Landed) -> DataFrame:
    ids = ["symbol", "minute"]
    return quality.union_all([
        quality.check_relationship(w.fact, "symbol_version_key", w.dim_symbol, "symbol_version_key", ids),
        quality.check_relationship(w.fact, "date_key", w.dim_date, "date_key", ids),
        quality.check_relationship(w.fact, "minute_key", w.dim_time, "minute_key", ids),
    ])


def _check_fact_covers_raw(w: Landed) -> DataFrame:
    return quality.check_fact_covers_raw(w.raw, w.fact)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Symbol dimension rows missing a required value."""
    return _check_not_null(Landed(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-minutes occurring more than once among day-clipped candles of all fetches."""
    return _check_unique(Landed(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshot rows whose quote asset is not accepted."""
    return _check_accepted_values(Landed(spark, root))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Candles whose taker buy ratio is outside 0 to 1."""
    return _check_range(Landed(spark, root))


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Raw candles breaking price and size invariants."""
    return _check_expression(Landed(spark, root))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose dimension keys have no dimension row."""
    return _check_relationship(Landed(spark, root))


def check_complete_days(spark: SparkSession, root: str) -> DataFrame:
    """Fact symbol-days before the newest date without exactly 1440 minutes."""
    return quality.check_complete_days(Landed(spark, root).fact)


def check_fact_covers_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that never reached the fact."""
    return _check_fact_covers_raw(Landed(spark, root))


def check_minute_in_one_date(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-minutes the fact assigns to more than one date."""
    return quality.check_minute_in_one_date(Landed(spark, root).fact)


def check_one_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with more than one open version."""
    return quality.check_one_current_version(Landed(spark, root).dim_symbol)


def audit_table(spark: SparkSession, root: str) -> DataFrame:
    """Violations per check of the raw candles, which are published only if there are none."""
    w = Landed(spark, root)
    return publish_if_passed(w, w.raw, "raw_candles", quality.audit_table(w.raw))


def warehouse_tests(w: Landed) -> DataFrame:
    """Every warehouse data test as (test_name, violations, passed)."""
    tests = [
        ("check_not_null", _check_not_null(w)),
        ("check_unique", _check_unique(w)),
        ("check_accepted_values", _check_accepted_values(w)),
        ("check_range", _check_range(w)),
        ("check_expression", _check_expression(w)),
        ("check_relationship", _check_relationship(w)),
        ("check_complete_days", quality.check_complete_days(w.fact)),
        ("check_fact_covers_raw", _check_fact_covers_raw(w)),
        ("check_minute_in_one_date", quality.check_minute_in_one_date(w.fact)),
        ("check_one_current_version", quality.check_one_current_version(w.dim_symbol)),
        ("check_verdict_values", quality.check_accepted_values(w.reconciled, "verdict", reconcile.VERDICTS,
                                                               ["symbol", "minute", "verdict"])),
    ]
    return quality.union_all([quality.violations_row(name, df) for name, df in tests])


def warehouse_test_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse data test with its violation count; the fact is published only if all pass."""
    w = Landed(spark, root)
    # Staged once: most tests read one of these.
    w.dim_symbol = w.materialize(w.dim_symbol, "dim_symbol")
    w.fact = w.materialize(w.fact, "fact")
    return publish_if_passed(w, w.fact, "fact_ohlcv_1m", warehouse_tests(w))


# ---- health ----------------------------------------------------------------------------------------


def heartbeat_health(spark: SparkSession, root: str) -> DataFrame:
    """Status of every heartbeat reading against its service's policy."""
    w = Landed(spark, root)
    return health.heartbeat_health(w.table("heartbeat_log"), w.table("health_policy"))


def health_report(spark: SparkSession, root: str) -> DataFrame:
    """Health per host and check time."""
    return health.health_report(heartbeat_health(spark, root))


__all__ = [name for name in dir() if not name.startswith("_")]
