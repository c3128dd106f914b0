"""The nightly warehouse load, with a stored record of what earlier runs loaded.

Each night the load looks at the candle days it doesn't hold yet, takes those
that are complete for every symbol that traded on them, writes them to the raw
candle table as whole dates and records them.  Days in the record are never
read or cleaned again, so a night's work doesn't grow with the history, and a
repeated run loads nothing.  The record is written after the rows: a run that
stops between the two loads the same dates once more, to the same effect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import utc_instant
from tickloom.operators import candles as candle_ops
from tickloom.operators.instruments import listed_as_active
from tickloom.plans.landed import Landed
from tickloom.sources import layers
from tickloom.sources.layers import _exists

# 99 % of a day's minutes, as the ingest gate asks for.
COMPLETE_MINUTES = 1426

RECORD = "target string, dt date, loaded_at timestamp, status string"
TARGET = "klines_1m"


class NightlyLoad:
    """Raw candle table and record of loads under one folder."""

    def __init__(self, w: Landed, folder: str, complete_minutes: int = COMPLETE_MINUTES):
        self.w = w
        self.raw_path = f"{folder}/raw/klines_1m"
        self.record_path = f"{folder}/loads"
        self.complete_minutes = complete_minutes

    def record(self) -> DataFrame:
        """Every finished load, in the layout of the landed load history."""
        if not _exists(self.w.spark, self.record_path):
            return self.w.spark.createDataFrame([], RECORD)
        return self.w.spark.read.schema(RECORD).parquet(self.record_path)

    def run(self, pages: DataFrame, required: DataFrame, run_at: _dt.datetime) -> DataFrame:
        """Load what is complete at ``run_at`` and not yet held; one row per date looked at.

        Only pages fetched by then and dates before the run's own count.
        ``required`` names the symbols (dt, symbol) a date can't do without.
        A date is 'held' when an earlier run loaded it, 'incomplete' when no
        symbol is required or one lacks minutes, else 'loaded'.
        """
        today = F.lit(run_at.date())
        # One row per date; stored apart from the record, which this run extends.
        held = self.w.materialize(self.record().where((F.col("target") == TARGET) & (F.col("status") == "success") & (F.col("dt") < today))
                                  .select("dt").distinct(), "held")
        seen = pages.where((F.col("fetched_at") <= utc_instant(run_at)) & (F.col("dt") < today))
        clean = self.w.materialize(candle_ops.dedupe_candles(seen.join(held, "dt", "left_anti")), "new_candles")
        minutes = clean.groupBy("dt", "symbol").agg(F.count(F.lit(1)).alias("minutes"))
        enough = (required.where(F.col("dt") < today).join(minutes, ["dt", "symbol"], "left").groupBy("dt")
                  .agg(F.min(F.coalesce("minutes", F.lit(0))).alias("least"), F.sum("minutes").alias("rows")))
        loaded = F.coalesce(F.col("least") >= self.complete_minutes, F.lit(False))
        found = self.w.materialize(clean.select("dt").distinct().join(enough, "dt", "left").select(
            "dt", F.when(loaded, "loaded").otherwise("incomplete").alias("outcome"),
            F.when(loaded, F.col("rows")).otherwise(0).cast("bigint").alias("rows")), "outcomes")
        new_dates = found.where("outcome = 'loaded'").select("dt")
        rows = clean.join(new_dates, "dt", "left_semi").join(required, ["dt", "symbol"], "left_semi")
        if layers.replace_days(candle_ops.type_candles(rows), self.raw_path, run_at):
            done = new_dates.select(F.lit(TARGET).alias("target"), "dt", utc_instant(run_at).alias("loaded_at"), F.lit("success").alias("status"))
            done.coalesce(1).write.mode("append").parquet(self.record_path)
        report = found.unionByName(held.select("dt", F.lit("held").alias("outcome"), F.lit(0).cast("bigint").alias("rows")))
        return report.select(utc_instant(run_at).alias("run_at"), "dt", "outcome", "rows")


RUN_TIMES = [_dt.datetime(2026, 9, day, 1, 30) for day in range(15, 22)]


def nightly_warehouse_runs(spark: SparkSession, root: str, run_times: list[_dt.datetime] | None = None) -> DataFrame:
    """Replay the nightly loads of the run window from an empty table; one row per run and date."""
    w = Landed(spark, root)
    load = NightlyLoad(w, w.workspace)
    required = w.materialize(listed_as_active(w.universe, w.listings), "required")
    reports = [load.run(w.pages, required, at) for at in run_times or RUN_TIMES]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
