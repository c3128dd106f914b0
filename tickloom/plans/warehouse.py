"""Warehouse jobs: raw loads with day replacement, the symbol history, the star schema and reconciliation.

Each job audits what it is about to publish and writes only when the checks
pass; a failing check raises ``PublicationBlocked`` with the report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import candles as candle_ops
from tickloom.operators import health, history, marts, quality, reconcile
from tickloom.plans.ingest import ingest_days
from tickloom.plans.landed import AS_OF, FIRST_DATE, LOADED_AT, Landed
from tickloom.sources import layers


class PublicationBlocked(RuntimeError):
    """A table failed its checks and was not published."""

    def __init__(self, table: str, report: list):
        super().__init__(f"{table} not published; failing checks: {report}")
        self.report = report


def publish(df: DataFrame, path: str, checks: DataFrame, table: str, keys: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` only when every row of the ``checks`` report passed."""
    failing = checks.where(~F.col("passed")).collect()
    if failing:
        raise PublicationBlocked(table, [r.asDict() for r in failing])
    # The whole table is replaced, so dates that vanished from it don't stay.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_if_passed(w: Landed, df: DataFrame, table: str, checks: DataFrame) -> DataFrame:
    """Publish ``df`` under the job's marts when all checks pass, write nothing otherwise; returns the report either way."""
    report = w.materialize(checks, f"{table}_report")
    if report.where(~F.col("passed")).isEmpty():
        publish(df, f"{w.workspace}/marts/{table}", report, table)
    return report


def _report(named: list[tuple[str, DataFrame]]) -> DataFrame:
    return quality.union_all([quality.violations_row(n, v) for n, v in named])


# ---- raw candle load ---------------------------------------------------------------------------------

RAW_LOAD_COLUMNS = ["symbol", "minute", "dt", "trades", "loaded_at"] + \
    ["open", "high", "low", "close", "volume", "quote_volume", "taker_base", "taker_quote"]


def load_candle_days(w: Landed, layer: str, raw_path: str, loaded_at: _dt.datetime,
                     force: bool = False, allow_partial: bool = False) -> DataFrame:
    """Load the pending dates of ``layer`` into the raw table, replacing whole dates.

    Pending means: all symbols of the layer present and no successful earlier
    load.  The typed rows are audited before anything is written.  Returns
    the rows written (empty when nothing was pending).
    """
    bronze = layers.read_layer(w.spark, layer)
    labels = candle_ops.pending_days(bronze, w.table("load_history"), force=force, allow_partial=allow_partial)
    pending = labels.where(F.col("label") == "pending").select("dt")
    typed = candle_ops.type_candles(bronze.join(pending, "dt", "left_semi"))
    staged = w.materialize(typed, "raw_candidates")
    report = quality.audit_table(staged)
    failing = report.where(~F.col("passed")).collect()
    if failing:
        raise PublicationBlocked("raw.klines_1m", [r.asDict() for r in failing])
    layers.replace_days(staged, raw_path, loaded_at)
    if staged.isEmpty():
        return staged.withColumn("loaded_at", F.lit(None).cast("timestamp")).select(*RAW_LOAD_COLUMNS)
    written = w.spark.read.parquet(raw_path).join(pending, "dt", "left_semi")
    return written.select(*RAW_LOAD_COLUMNS)


def warehouse_candle_load(spark: SparkSession, root: str, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Ingest the run window into the layer, then load its pending days into the raw candle table."""
    w = Landed(spark, root)
    layer = f"{w.workspace}/bronze/klines_1m"
    ingest_days(w, layer, FIRST_DATE, _dt.date(2026, 9, 20), AS_OF)
    return load_candle_days(w, layer, f"{w.workspace}/raw/klines_1m", loaded_at)


# ---- instruments and history -------------------------------------------------------------------------


def load_instrument_snapshots(w: Landed, raw_path: str, loaded_at: _dt.datetime) -> DataFrame:
    """Write the daily snapshots to the raw instrument table, replacing each snapshot date whole."""
    layers.replace_days(w.snapshots, raw_path, loaded_at, date_col="snapshot_date")
    return w.spark.read.parquet(raw_path)


def instrument_snapshot_load(spark: SparkSession, root: str, loaded_at: _dt.datetime = LOADED_AT) -> DataFrame:
    """Load the daily snapshots and bring the symbol history up to date with every stored date."""
    w = Landed(spark, root)
    stored = load_instrument_snapshots(w, f"{w.workspace}/raw/exchange_info", loaded_at)
    h = history.scd2_history(stored)
    return h.select("symbol", "valid_from", "valid_to", *history.CHECK_COLUMNS, "base_asset", "quote_asset")


def fold_history(w: Landed, snapshots: DataFrame, folder: str) -> DataFrame:
    """Apply each snapshot date in ascending order, as a daily schedule would; one stored state per date."""
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    state = None
    for d in dates:
        at = _dt.datetime.combine(d, _dt.time())
        today = snapshots.where(F.col("snapshot_date") == F.lit(d))
        if state is None:
            empty = w.spark.createDataFrame([], history.scd2_history(snapshots.limit(0)).schema)
            state = empty
        nxt = history.scd2_apply(state, today, at)
        path = f"{folder}/state={d.isoformat()}"
        nxt.write.mode("overwrite").parquet(path)
        state = w.spark.read.parquet(path)
    if state is None:
        return history.scd2_history(snapshots.limit(0))
    return state


def scd2_fold_daily(spark: SparkSession, root: str) -> DataFrame:
    """The symbol history built by applying each day's snapshot in turn."""
    w = Landed(spark, root)
    return fold_history(w, w.snapshots, f"{w.workspace}/history")


# ---- star schema -------------------------------------------------------------------------------------


def build_star(w: Landed, folder: str, raw: DataFrame | None = None) -> dict[str, DataFrame]:
    """Publish dim_date, dim_time, dim_symbol and the fact, each only after its checks pass."""
    raw = w.materialize(raw if raw is not None else w.raw, "raw_for_star")
    out: dict[str, DataFrame] = {}
    dd = marts.dim_date(raw)
    out["dim_date"] = publish(dd, f"{folder}/dim_date", _report([
        ("check_not_null", quality.check_not_null(dd, ["date_key"], ["date_key", "date"])),
        ("check_unique", quality.check_unique(dd, ["date_key"]))]), "dim_date")
    dt = marts.dim_time(w.spark)
    out["dim_time"] = publish(dt, f"{folder}/dim_time", _report([
        ("check_unique", quality.check_unique(dt, ["minute_key"])),
        ("check_range", quality.check_range(dt, "minute_key", 0, 1439, ["minute_key"])),
        ("check_accepted_values", quality.check_accepted_values(dt, "session", ["asia", "europe", "americas"],
                                                                ["minute_key"]))]), "dim_time")
    versions = history.backdate_versions(w.history)
    ds = marts.dim_symbol(versions, marts.symbol_activity(raw), raw)
    ds_checks = _report([
        ("check_not_null", quality.check_not_null(
            ds, ["symbol", "valid_from"],
            ["symbol_version_key", "symbol_key", "symbol", "status", "valid_from", "quote_asset"],
            exempt={"quote_asset": F.col("status") == "DELISTED"})),
        ("check_unique", quality.check_unique(ds, ["symbol_version_key"])),
        ("check_one_current_version", quality.check_one_current_version(ds))])
    out["dim_symbol"] = publish(ds, f"{folder}/dim_symbol", ds_checks, "dim_symbol")
    # Staged once: the checks and the publication read the same rows.
    fact = w.materialize(marts.build_fact(raw, out["dim_symbol"], LOADED_AT), "fact")
    ids = ["symbol", "minute"]
    fact_checks = _report([
        ("check_not_null", quality.check_not_null(fact, ids, ["symbol_key", "symbol_version_key", "date_key",
                                                              "minute_key"])),
        ("check_unique", quality.check_unique(fact, ["symbol", "minute"])),
        ("check_relationship", quality.union_all([
            quality.check_relationship(fact, "symbol_version_key", out["dim_symbol"], "symbol_version_key", ids),
            quality.check_relationship(fact, "date_key", out["dim_date"], "date_key", ids),
            quality.check_relationship(fact, "minute_key", out["dim_time"], "minute_key", ids)])),
        ("check_minute_in_one_date", quality.check_minute_in_one_date(fact))])
    out["fact"] = publish(fact, f"{folder}/fact_ohlcv_1m", fact_checks, "fact_ohlcv_1m", keys=["date_key"])
    return out


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star schema; returns the published fact."""
    w = Landed(spark, root)
    star = build_star(w, f"{w.workspace}/marts")
    return star["fact"].select("symbol", "minute", "symbol_key", "symbol_version_key", "date_key", "minute_key",
                               "close", "trades", "vwap", "loaded_at")


# ---- reconciliation and health -----------------------------------------------------------------------


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per reconciled minute; verdicts and daily coverage are published if their checks pass.

    A failing check keeps its table from being published and stays in the report beside it.
    """
    w = Landed(spark, root)
    rec = w.materialize(w.reconciled, "reconciled")
    coverage = w.materialize(reconcile.stream_coverage(w.raw, w.stream_bars), "coverage")
    publish_if_passed(w, coverage, "fct_stream_coverage", _report([
        ("check_range", quality.check_range(coverage, "coverage_pct", 0, 100, ["dt", "symbol"]))]))
    publish_if_passed(w, rec, "fct_layer_reconciliation", _report([
        ("check_accepted_values", quality.check_accepted_values(rec, "verdict", reconcile.VERDICTS,
                                                                ["symbol", "minute"]))]))
    return rec.select("symbol", "minute", "batch_trades", "stream_trades", "volume_diff", "open_matches",
                            "close_matches", "verdict")


def stream_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-reading heartbeat checks (kept as a table) and the health report per host and time."""
    w = Landed(spark, root)
    checks = health.heartbeat_health(w.table("heartbeat_log"), w.table("health_policy"))
    stored = w.materialize(checks, "heartbeat_checks")
    return health.health_report(stored)
