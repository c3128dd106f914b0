"""Repair of the stored fact after the symbol history was corrected.

A listing that is corrected late moves the starts of symbol versions, so stored
minutes may point to the wrong one.  The stored dimension tells which version
each symbol-day had; comparing it with the corrected one, day by day, names the
dates to rewrite.  Both are small beside the fact, of which only those dates
are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import history, instruments, marts
from tickloom.plans.landed import LOADED_AT, Landed
from tickloom.sources import layers


def versions_by_day(dim: DataFrame, days: DataFrame) -> DataFrame:
    """(symbol, dt, symbol_version_key) for the symbol-days in ``days``; versions start at midnight UTC."""
    d = dim.select(F.col("symbol").alias("_symbol"), "valid_from", "valid_to", "symbol_version_key")
    start = F.to_timestamp("dt")
    valid = (F.col("symbol") == F.col("_symbol")) & (start >= F.col("valid_from")) & (F.col("valid_to").isNull() | (start < F.col("valid_to")))
    return days.join(d, valid).select("symbol", "dt", "symbol_version_key")


class StoredFact:
    """The minute fact, by date, and the symbol dimension it was built with, under one folder."""

    def __init__(self, w: Landed, folder: str):
        self.w = w
        self.fact_path = f"{folder}/fact_ohlcv_1m"
        self.dim_path = f"{folder}/dim_symbol"

    def fact(self) -> DataFrame:
        return self.w.spark.read.parquet(self.fact_path)

    def dim(self) -> DataFrame:
        return self.w.spark.read.parquet(self.dim_path)

    def _store(self, rows: DataFrame, dim: DataFrame) -> None:
        layers.write_partitioned(rows, self.fact_path, ["date_key"])
        dim.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.dim_path)

    def build(self, raw: DataFrame, dim: DataFrame) -> None:
        dim = self.w.materialize(dim, "dim_symbol")
        self._store(marts.build_fact(raw, dim, LOADED_AT), dim)

    def correct(self, raw: DataFrame, dim: DataFrame) -> DataFrame:
        """Rewrite the dates on which ``dim`` gives a row another version; returns the changed symbol-days.

        ``raw`` holds the candles the fact was built from.  The new dimension
        is stored last, so a run that stops before that is simply repeated.
        Every symbol has a version at any time from its first, backdated one
        on, so no date loses all its rows.
        """
        w = self.w
        dim = w.materialize(dim, "corrected_dim")
        # One row per symbol and day.
        days = w.materialize(raw.groupBy("symbol", "dt").agg(F.count(F.lit(1)).alias("rows")), "symbol_days")
        old = versions_by_day(self.dim(), days).withColumnRenamed("symbol_version_key", "old_version_key")
        new = versions_by_day(dim, days).withColumnRenamed("symbol_version_key", "new_version_key")
        moved = old.join(new, ["symbol", "dt"], "full").where(~F.col("old_version_key").eqNullSafe(F.col("new_version_key")))
        changed = w.materialize(days.join(moved, ["symbol", "dt"]).select("symbol", "dt", "rows", "old_version_key", "new_version_key"), "changed_days")
        affected = changed.select("dt").distinct()
        self._store(marts.build_fact(raw.join(affected, "dt", "left_semi"), dim, LOADED_AT), dim)
        return changed


def first_known_dim(w: Landed) -> DataFrame:
    """The symbol dimension from each day's first listing, before any correction."""
    listings = instruments.daily_listings(w.flat_instruments, first=True)
    snapshots = instruments.mark_delisted(listings, w.universe, w.table("instrument_responses"))
    versions = history.backdate_versions(history.scd2_history(snapshots))
    return marts.dim_symbol(versions, w.activity, w.raw)


def rebuild_fact_after_correction(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact from the listings as first known, then bring it in line with the corrected ones."""
    w = Landed(spark, root)
    stored = StoredFact(w, f"{w.workspace}/marts")
    raw = w.materialize(w.raw, "raw_candles")
    stored.build(raw, first_known_dim(w))
    return stored.correct(raw, w.dim_symbol)

