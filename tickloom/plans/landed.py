"""Derived tables of one warehouse root, built lazily and shared within a job.

``Landed(spark, root)`` reads the landed tables with explicit schemas and
exposes the derived DataFrames the jobs combine: decoded trades, flagged late
trades, clean and raw candles, daily instrument snapshots, the symbol history
and the star schema.  Nothing is computed until a job acts on a result.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import session
from tickloom.operators import bars as bar_ops
from tickloom.operators import candles as candle_ops
from tickloom.operators import history, instruments, lateness, marts, reconcile
from tickloom.sources import instruments as instrument_source
from tickloom.sources import trades as trade_source
from tickloom.sources.candles import decode_candle_pages
from tickloom.sources.landed import read_landed, spread

UTC = _dt.timezone.utc

# The run window of the landed data this library ships jobs for: candles and
# listings from 2026-09-14, the "as of" instant of the last partial day, and
# the load stamp used by warehouse loads.
AS_OF = _dt.datetime(2026, 9, 20, 9, 30)
FIRST_DATE = _dt.date(2026, 9, 14)
LOADED_AT = _dt.datetime(2026, 9, 20, 10, 0)
BAR_WIDTH_S = 60
GRACE_S = 5


class Landed:
    """Landed and derived tables of a warehouse root."""

    def __init__(self, spark: SparkSession, root: str, width_s: int = BAR_WIDTH_S, grace_s: int = GRACE_S):
        self.spark = session.prepare(spark)
        self.root = root
        self.width_s = width_s
        self.grace_s = grace_s
        self._workspace = None
        self._written = 0

    @property
    def workspace(self) -> str:
        """This job's folder under the shared checkpoint root, created on first use."""
        if self._workspace is None:
            self._workspace = session.new_workspace(self.spark, "job")
        return self._workspace

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table once and read it back.

        Used for tables that several branches of a job read (decoded trades,
        clean candles): the JSON is parsed once, the lineage is cut, and a lost
        executor costs a re-read instead of a re-parse.  Every call writes a
        new folder, so a table that an earlier plan still reads is never
        overwritten.
        """
        self._written += 1
        path = f"{self.workspace}/{name}-{self._written}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    # ---- trade stream -------------------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return spread(self.table("trade_messages"))

    @cached_property
    def trades(self) -> DataFrame:
        return self.materialize(trade_source.decode_trades(self.messages), "trades")

    @cached_property
    def flagged(self) -> DataFrame:
        """Valid trades with ``akey``, ``minute``, ``close_key`` and ``late``."""
        return lateness.flag_late(self.trades, self.width_s, self.grace_s, keep=self.materialize)

    @cached_property
    def late(self) -> DataFrame:
        return lateness.late_rows(self.flagged)

    @cached_property
    def stream_bars(self) -> DataFrame:
        """Bars the stream emits: non-late trades of windows closed by the final watermark."""
        on_time = self.flagged.where(~F.col("late"))
        built = bar_ops.finish_bars(bar_ops.partial_bars(on_time))
        return built.where(lateness.closed_bars_filter(self.trades, self.width_s, self.grace_s))

    def bars_of(self, trades: DataFrame) -> DataFrame:
        """Bars the stream would have emitted had ``trades`` been all it read."""
        flagged = lateness.flag_late(trades, self.width_s, self.grace_s, keep=self.materialize)
        built = bar_ops.finish_bars(bar_ops.partial_bars(flagged.where(~F.col("late"))))
        return built.where(lateness.closed_bars_filter(trades, self.width_s, self.grace_s))

    @cached_property
    def raw_stream_bars(self) -> DataFrame:
        return reconcile.type_stream_bars(self.stream_bars)

    # ---- candles --------------------------------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return self.table("candle_pages")

    @cached_property
    def decoded_candles(self) -> DataFrame:
        return decode_candle_pages(self.pages)

    @cached_property
    def clean(self) -> DataFrame:
        return self.materialize(candle_ops.dedupe_candles(self.pages), "clean_candles")

    @cached_property
    def raw(self) -> DataFrame:
        return candle_ops.type_candles(self.clean)

    # ---- instruments ----------------------------------------------------------------------------
    @cached_property
    def universe(self) -> DataFrame:
        return instruments.universe(self.table("tracked_pairs"))

    @cached_property
    def flat_instruments(self) -> DataFrame:
        return instrument_source.flatten_instruments(self.table("instrument_responses"))

    @cached_property
    def listings(self) -> DataFrame:
        return instruments.daily_listings(self.flat_instruments)

    @cached_property
    def active_report(self) -> DataFrame:
        return instruments.active_universe(self.universe, self.listings)

    @cached_property
    def active_symbols(self) -> DataFrame:
        return self.active_report.where("active").select("symbol")

    @cached_property
    def snapshots(self) -> DataFrame:
        return instruments.mark_delisted(self.listings, self.universe, self.table("instrument_responses"))

    # ---- history and star schema ----------------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        return history.scd2_history(self.snapshots)

    @cached_property
    def versions(self) -> DataFrame:
        return history.backdate_versions(self.history)

    @cached_property
    def activity(self) -> DataFrame:
        return marts.symbol_activity(self.raw)

    @cached_property
    def dim_symbol(self) -> DataFrame:
        return marts.dim_symbol(self.versions, self.activity, self.raw)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.build_fact(self.raw, self.dim_symbol, LOADED_AT)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.raw)

    @cached_property
    def dim_time(self) -> DataFrame:
        return marts.dim_time(self.spark)

    # ---- reconciliation -------------------------------------------------------------------------
    @cached_property
    def reconciled(self) -> DataFrame:
        return reconcile.classify_verdict(reconcile.reconcile_layers(self.raw, self.raw_stream_bars))

    def summary(self, start: _dt.date = FIRST_DATE, end: _dt.date = _dt.date(2026, 9, 21),
                as_of: _dt.datetime = AS_OF) -> DataFrame:
        cells = candle_ops.day_cells(self.active_symbols, start, end)
        return candle_ops.summarise_days(self.clean, cells, as_of)
