"""Candle ingest jobs: the daily gated ingest, backfills and the layer round trip."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import candles as candle_ops
from tickloom.operators import instruments
from tickloom.plans.landed import AS_OF, FIRST_DATE, Landed
from tickloom.sources import layers

LAYER_COLUMNS = ["symbol", "minute", "dt", "open_time", "trades", "open", "high", "low", "close", "volume",
                 "quote_volume", "taker_base", "taker_quote"]


def ingest_days(w: Landed, layer: str, start: _dt.date, end: _dt.date, as_of: _dt.datetime,
                threshold_pct: int = 99) -> DataFrame:
    """Gate each date of [start, end] and write the clean candles of passed dates into ``layer``.

    Fails when no configured symbol is active.  Returns the gate report; each
    passed symbol-day replaces its partition, failed dates write nothing.
    """
    instruments.require_active(w.active_report)
    active = w.active_symbols
    clean = w.clean.join(active, "symbol", "left_semi").where(F.col("dt").between(F.lit(start), F.lit(end)))
    cells = candle_ops.day_cells(active, start, end)
    gate = candle_ops.completeness_gate(candle_ops.summarise_days(clean, cells, as_of), threshold_pct)
    gate = w.materialize(gate, "gate")
    passed = gate.where("passed").select("dt")
    layers.write_bronze(clean.join(passed, "dt", "left_semi"), layer)
    return gate


def daily_candle_ingest(spark: SparkSession, root: str, start: _dt.date = FIRST_DATE,
                        end: _dt.date = _dt.date(2026, 9, 20), as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Gated daily ingest of the run window; returns the written layer read back."""
    w = Landed(spark, root)
    layer = f"{w.workspace}/bronze/klines_1m"
    ingest_days(w, layer, start, end, as_of)
    return layers.read_layer(w.spark, layer).select(*LAYER_COLUMNS)


def backfill(w: Landed, layer: str, symbols: DataFrame, start: _dt.date, end: _dt.date,
             force: bool = False) -> DataFrame:
    """Fill the symbol-days of [start, end] that ``layer`` lacks; returns one outcome row per cell.

    Outcomes: skipped (already in the layer, unless ``force``), written (at
    least one clean candle, written even if incomplete) or no_candles.  The
    cells present in the layer are read from its folder names, so a rerun
    resumes where the previous one stopped.
    """
    cells = candle_ops.day_cells(symbols, start, end)
    present = layers.layer_cells(w.spark, layer).withColumn("_present", F.lit(True))
    counts = w.clean.groupBy("symbol", "dt").agg(F.count(F.lit(1)).alias("_rows"))
    plan = (cells.join(present, ["symbol", "dt"], "left").join(counts, ["symbol", "dt"], "left")
            .select("symbol", "dt", F.coalesce("_present", F.lit(False)).alias("_present"),
                    F.coalesce("_rows", F.lit(0)).cast("bigint").alias("_rows")))
    skip = F.col("_present") & F.lit(not force)
    report = plan.select(
        "symbol", "dt",
        F.when(skip, "skipped").when(F.col("_rows") > 0, "written").otherwise("no_candles").alias("outcome"),
        F.when(~skip, F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"))
    report = w.materialize(report, f"backfill-{_stamp()}")
    todo = report.where(F.col("outcome") == "written").select("symbol", "dt")
    layers.write_bronze(w.clean.join(todo, ["symbol", "dt"], "left_semi"), layer)
    return report


def candle_backfill(spark: SparkSession, root: str, start: _dt.date = FIRST_DATE,
                    end: _dt.date = _dt.date(2026, 9, 19)) -> DataFrame:
    """Backfill the run window into the layer built by the daily ingest; returns the first run's report."""
    w = Landed(spark, root)
    layer = f"{w.workspace}/bronze/klines_1m"
    ingest_days(w, layer, FIRST_DATE, _dt.date(2026, 9, 20), AS_OF)
    return backfill(w, layer, w.universe, start, end)


def write_bronze(spark: SparkSession, root: str) -> DataFrame:
    """All clean candles written to a day/symbol partitioned layer and read back."""
    w = Landed(spark, root)
    layer = f"{w.workspace}/bronze/klines_1m"
    layers.write_bronze(w.clean, layer)
    return layers.read_layer(w.spark, layer).select(*LAYER_COLUMNS)


def read_layer(spark: SparkSession, root: str,
               dates: tuple = (_dt.date(2026, 9, 15), _dt.date(2026, 9, 19), _dt.date(2026, 9, 21))) -> DataFrame:
    """The layer of all clean candles, read back for chosen dates only (partition pruning)."""
    w = Landed(spark, root)
    layer = f"{w.workspace}/bronze/klines_1m"
    layers.write_bronze(w.clean, layer)
    return layers.read_layer(w.spark, layer, list(dates)).select("symbol", "dt", "minute", "open", "close", "volume",
                                                                 "trades")


def _stamp() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
