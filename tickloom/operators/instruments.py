"""Instrument listings: daily listings, the active universe, daily snapshots with delistings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.sources.instruments import INSTRUMENT_COLUMNS

SNAPSHOT_COLUMNS = ["snapshot_date"] + INSTRUMENT_COLUMNS


def universe(tracked: DataFrame) -> DataFrame:
    """Configured symbols with ingest enabled, distinct, compared exactly."""
    return tracked.where(F.col("enabled") == True).select("symbol").distinct()


def daily_listings(flat: DataFrame, first: bool = False) -> DataFrame:
    """Per (snapshot_date, symbol) the row of the latest fetch, ties to the greatest response_id.

    With ``first`` the row of the earliest fetch: the listing as it was first known.
    """
    order = [F.col(c).asc() if first else F.col(c).desc() for c in ("fetched_at", "response_id")]
    wanted = Window.partitionBy("snapshot_date", "symbol").orderBy(*order)
    return (flat.withColumn("_r", F.row_number().over(wanted)).where("_r = 1")
            .select(*SNAPSHOT_COLUMNS))


def active_universe(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Universe symbols with their newest listing status and whether they are active.

    Active means status TRADING with spot trading allowed, in the listings of
    the globally newest snapshot date.
    """
    newest = listings.where(F.col("snapshot_date") == listings.agg(F.max("snapshot_date")).scalar())
    j = pairs.join(newest.select("symbol", "status", "spot_trading_allowed"), "symbol", "left")
    active = F.coalesce((F.col("status") == "TRADING") & (F.col("spot_trading_allowed") == True),
                        F.lit(False))
    return j.select("symbol", "status", active.alias("active"))


def listed_as_active(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """(dt, symbol): universe symbols that a day's own listing shows as trading with spot allowed."""
    trading = (F.col("status") == "TRADING") & (F.col("spot_trading_allowed") == True)
    return listings.where(trading).join(pairs, "symbol", "left_semi").select(F.col("snapshot_date").alias("dt"), "symbol")


def require_active(report: DataFrame) -> DataFrame:
    """Fails when no symbol of an active_universe report is active."""
    if report.where("active").limit(1).count() == 0:
        raise RuntimeError("no configured symbol is trading with spot allowed")
    return report


def mark_delisted(listings: DataFrame, pairs: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Daily snapshots: every snapshot date x universe symbol; an unlisted pair becomes DELISTED.

    The cells are generated per universe row from the (scalar) date bounds and
    trimmed to the dates that exist, so no join multiplies two tables.
    ``responses`` names the snapshot dates; a date whose listing holds no pair
    counts too.  Without it the dates are those of the listings.
    """
    dates = (listings if responses is None else responses).select("snapshot_date").where("snapshot_date is not null").distinct()
    lo, hi = dates.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if lo is None:
        return listings.join(pairs, "symbol", "left_semi").select(*SNAPSHOT_COLUMNS)
    cells = (pairs.select("symbol", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("snapshot_date"))
             .join(dates, "snapshot_date", "left_semi"))
    listed = listings.join(pairs, "symbol", "left_semi").withColumn("_present", F.lit(True))
    j = cells.join(listed, ["snapshot_date", "symbol"], "left")
    out = [F.col("snapshot_date"), F.col("symbol"),
           F.when(F.col("_present"), F.col("status")).otherwise(F.lit("DELISTED")).alias("status")]
    out += [F.col(c) for c in INSTRUMENT_COLUMNS if c not in ("symbol", "status")]
    return j.select(*out)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the globally newest snapshot date only."""
    return snapshots.where(F.col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).scalar())
