"""Type 2 history of symbol attributes.

``scd2_history`` builds every version from all stored daily snapshots in one
pass with window functions per symbol (a symbol has one row per snapshot date,
so no group grows with the data).  ``scd2_apply`` is the daily step that a
schedule runs against the stored history; folding it over the dates gives the
same rows as ``scd2_history``.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import utc_instant

from tickloom.operators.broadcasts import hint_small

CHECK_COLUMNS = ["status", "tick_size", "step_size", "min_notional", "spot_trading_allowed",
                 "margin_trading_allowed"]
CARRIED_COLUMNS = ["base_asset", "quote_asset", "min_qty", "max_qty"]
HISTORY_COLUMNS = ["symbol", "valid_from", "valid_to"] + CHECK_COLUMNS + CARRIED_COLUMNS


def _changed(cols: list[str], left: str, right: str) -> Column:
    """Any column differs between two prefixes, NULL-safe (NULL equals NULL)."""
    return reduce(lambda a, b: a | b, [~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def _midnight(d) -> Column:
    return F.to_timestamp(d if isinstance(d, Column) else F.col(d))


def scd2_history(snapshots: DataFrame, key: str = "symbol", check_cols: list[str] | None = None,
                 carried_cols: list[str] | None = None) -> DataFrame:
    """Versions over all snapshot dates: open on first sight, on a change and on return after absence.

    A version closes at the next version's start or at the first snapshot date
    where the key is absent; it stays open (valid_to NULL) at the last date.
    """
    check_cols = check_cols or CHECK_COLUMNS
    carried_cols = CARRIED_COLUMNS if carried_cols is None else carried_cols
    # Global ordinal of each snapshot date: one row per date, so it is tiny.
    dates = snapshots.select("snapshot_date").distinct()
    ordinal = dates.select("snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("idx"))
    last_idx = ordinal.count()
    rows = snapshots.join(hint_small(ordinal, last_idx), "snapshot_date")
    by_key = Window.partitionBy(key).orderBy("idx")
    prev = rows.select(key, "idx", "snapshot_date", *check_cols, *carried_cols,
                       F.lag("idx").over(by_key).alias("_prev_idx"),
                       F.lead("idx").over(by_key).alias("_next_idx"),
                       *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in check_cols])
    opens = (F.col("_prev_idx").isNull() | (F.col("_prev_idx") != F.col("idx") - 1)
             | _changed(check_cols, "", "_prev_"))
    flagged = prev.withColumn("_opens", opens)
    # The key is absent on the date right after this row when the next row is not the next date.
    gap_after = F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("idx") + 1)
    flagged = flagged.withColumn("_absent_after", gap_after & (F.col("idx") < last_idx))
    flagged = flagged.withColumn("_version", F.sum(F.col("_opens").cast("int")).over(
        by_key.rowsBetween(Window.unboundedPreceding, 0)))
    # Close date by absence: the snapshot date with ordinal idx + 1.
    next_dates = ordinal.select(F.col("idx").alias("_absent_idx"), F.col("snapshot_date").alias("_absent_date"))
    flagged = flagged.withColumn("_absent_idx", F.when(F.col("_absent_after"), F.col("idx") + 1))
    flagged = flagged.join(hint_small(next_dates, last_idx), "_absent_idx", "left")
    versions = flagged.groupBy(key, "_version").agg(
        F.min("snapshot_date").alias("_from"),
        F.max_by("_absent_date", "idx").alias("_closed_by_absence"),
        *[F.min_by(c, "idx").alias(c) for c in check_cols + carried_cols])
    by_version = Window.partitionBy(key).orderBy("_from")
    versions = versions.withColumn("_next_from", F.lead("_from").over(by_version))
    valid_to = F.coalesce(F.col("_closed_by_absence"), F.col("_next_from"))
    return versions.select(key, _midnight("_from").alias("valid_from"), _midnight(valid_to).alias("valid_to"),
                           *check_cols, *carried_cols)


def scd2_apply(history: DataFrame, snapshot: DataFrame, at: _dt.datetime, key: str = "symbol",
               check_cols: list[str] | None = None, carried_cols: list[str] | None = None) -> DataFrame:
    """One Type 2 step at ``at``: close changed or vanished open versions, open new and changed ones."""
    check_cols = check_cols or CHECK_COLUMNS
    carried_cols = CARRIED_COLUMNS if carried_cols is None else carried_cols
    cols = check_cols + carried_cols
    at_lit = utc_instant(at)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    snap = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_in_snap", F.lit(True))
    o = open_.withColumn("_open", F.lit(True))
    j = o.join(snap, key, "full_outer")
    in_snap = F.coalesce(F.col("_in_snap"), F.lit(False))
    has_open = F.coalesce(F.col("_open"), F.lit(False))
    differs = _changed(check_cols, "", "_s_")
    # Open versions that stay open.
    keep = j.where(has_open & in_snap & ~differs).select(key, "valid_from", "valid_to", *cols)
    # Open versions closed at ``at`` (changed or vanished).
    close = j.where(has_open & (~in_snap | differs)).select(key, "valid_from", at_lit.alias("valid_to"), *cols)
    # New versions from the snapshot (no open version, or a changed one).
    new = j.where(in_snap & (~has_open | differs)).select(
        key, at_lit.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        *[F.col(f"_s_{c}").alias(c) for c in cols])
    return (closed.select(key, "valid_from", "valid_to", *cols)
            .unionByName(keep).unionByName(close).unionByName(new))


def backdate_versions(history: DataFrame, key: str = "symbol", epoch: _dt.datetime | None = None) -> DataFrame:
    """Each key's earliest version starts at 1970-01-01 so older facts still join; flags current rows."""
    epoch = epoch or _dt.datetime(1970, 1, 1)
    first = F.min("valid_from").over(Window.partitionBy(key))
    return history.select(
        *[F.when(F.col("valid_from") == first, utc_instant(epoch)).otherwise(F.col("valid_from"))
          .alias("valid_from") if c == "valid_from" else F.col(c) for c in history.columns],
        F.col("valid_to").isNull().alias("is_current"))
