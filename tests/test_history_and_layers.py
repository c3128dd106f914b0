"""Type 2 history laws, the point-in-time fact join, layer replacement and merges."""

import contextlib
import datetime as dt
import glob
import io
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tickloom.operators import history, marts
from tickloom.sources import layers

from util import rows

SNAP_SCHEMA = ("snapshot_date date, symbol string, status string, tick_size decimal(38,12), "
               "step_size decimal(38,12), min_notional decimal(38,12), spot_trading_allowed boolean, "
               "margin_trading_allowed boolean, base_asset string, quote_asset string, min_qty decimal(38,12), "
               "max_qty decimal(38,12)")


def _snap(spark, data):
    out = []
    for d, sym, status, tick in data:
        out.append((dt.date(2026, 9, d), sym, status, None if tick is None else Decimal(tick), Decimal("0.1"),
                    Decimal(5), True, False, sym[:3], "USDX", Decimal("0.1"), Decimal(100)))
    return spark.createDataFrame(out, SNAP_SCHEMA)


def _snapshots(spark):
    return _snap(spark, [
        (1, "AAA", "TRADING", "0.01"), (2, "AAA", "TRADING", "0.02"), (3, "AAA", "TRADING", "0.01"),
        (4, "AAA", "TRADING", "0.01"),
        (1, "BBB", "TRADING", "0.1"), (2, "BBB", "HALT", "0.1"), (4, "BBB", "HALT", "0.1"),
        (2, "CCC", "TRADING", None), (3, "CCC", "TRADING", None), (4, "CCC", "TRADING", "0.5"),
        (1, "DDD", "TRADING", "1"), (2, "DDD", "TRADING", "1"),
    ])


def _midnight(d):
    return dt.datetime(2026, 9, d)


def test_history_versions(spark):
    h = {(r.symbol, r.valid_from): r.valid_to for r in history.scd2_history(_snapshots(spark)).collect()}
    assert h == {
        ("AAA", _midnight(1)): _midnight(2), ("AAA", _midnight(2)): _midnight(3), ("AAA", _midnight(3)): None,
        ("BBB", _midnight(1)): _midnight(2), ("BBB", _midnight(2)): _midnight(3), ("BBB", _midnight(4)): None,
        ("CCC", _midnight(2)): _midnight(4), ("CCC", _midnight(4)): None,
        ("DDD", _midnight(1)): _midnight(3),
    }


def test_folding_daily_steps_equals_one_pass(spark):
    snaps = _snapshots(spark)
    state = spark.createDataFrame([], history.scd2_history(snaps.limit(0)).schema)
    for d in range(1, 5):
        today = snaps.where(F.col("snapshot_date") == F.lit(dt.date(2026, 9, d)))
        state = history.scd2_apply(state, today, _midnight(d))
        if d == 2:
            again = history.scd2_apply(state, today, _midnight(d))
            assert rows(again) == rows(state)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert rows(state) == rows(history.scd2_history(snaps).select(*state.columns))


def test_backdating_and_boundary_join(spark):
    versions = history.backdate_versions(history.scd2_history(_snapshots(spark)))
    aaa = sorted((r.valid_from, r.is_current) for r in versions.where("symbol = 'AAA'").collect())
    assert aaa[0] == (dt.datetime(1970, 1, 1), False) and aaa[-1][1]
    raw = spark.createDataFrame(
        [("AAA", dt.datetime(2026, 8, 1, 0, 0), dt.date(2026, 8, 1)),
         ("AAA", dt.datetime(2026, 9, 2, 0, 0), dt.date(2026, 9, 2)),
         ("AAA", dt.datetime(2026, 9, 2, 23, 59), dt.date(2026, 9, 2)),
         ("EEE", dt.datetime(2026, 9, 2, 0, 0), dt.date(2026, 9, 2))],
        "symbol string, minute timestamp, dt date").select(
        "*", *[F.lit(Decimal(1)).cast("decimal(38,12)").alias(c) for c in
               ["open", "high", "low", "close", "volume", "quote_volume", "taker_base", "taker_quote"]],
        F.lit(1).alias("trades"))
    dim = marts.dim_symbol(versions, marts.symbol_activity(raw), raw)
    fact = marts.build_fact(raw, dim, dt.datetime(2026, 9, 20, 10))
    got = {r.minute: r.symbol_version_key for r in fact.collect()}
    keys = {r.valid_from: r.symbol_version_key for r in dim.where("symbol = 'AAA'").collect()}
    assert len(got) == 3
    assert got[dt.datetime(2026, 8, 1)] == keys[dt.datetime(1970, 1, 1)]
    assert got[dt.datetime(2026, 9, 2)] == keys[_midnight(2)]
    import hashlib
    assert keys[_midnight(2)] == hashlib.md5(b"AAA-2026-09-02 00:00:00").hexdigest()


def test_exact_differences_keep_twelve_digits(spark):
    raw = spark.createDataFrame([(Decimal("0.00001234"), Decimal("0.00002468"), Decimal("0.00001234"),
                                  Decimal("0.00002468"), Decimal(0), Decimal(0), Decimal(0), 0)],
                                "open decimal(38,12), high decimal(38,12), low decimal(38,12), close decimal(38,12), "
                                "volume decimal(38,12), quote_volume decimal(38,12), taker_base decimal(38,12), "
                                "trades int")
    (m,) = marts.candle_measures(raw).collect()
    assert m.change_abs == Decimal("0.00001234") and m.range_abs == Decimal("0.00001234")
    assert m.vwap is None and m.taker_buy_ratio is None and m.is_empty_minute
    assert abs(m.change_pct - 1.0) < 1e-12


def _table(spark, data):
    return spark.createDataFrame(data, "symbol string, minute timestamp, dt date, close decimal(38,12)")


def test_replace_days_removes_vanished_rows_and_ignores_empty_loads(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    first = _table(spark, [("A", dt.datetime(2026, 9, 1), d1, Decimal(1)), ("B", dt.datetime(2026, 9, 1), d1, Decimal(2)),
                           ("A", dt.datetime(2026, 9, 2), d2, Decimal(3))])
    layers.replace_days(first, path, dt.datetime(2026, 9, 20, 10))
    layers.replace_days(first, path, dt.datetime(2026, 9, 20, 10))
    assert spark.read.parquet(path).count() == 3
    layers.replace_days(_table(spark, [("A", dt.datetime(2026, 9, 1), d1, Decimal(9))]), path,
                        dt.datetime(2026, 9, 20, 11))
    assert not layers.replace_days(first.limit(0), path, dt.datetime(2026, 9, 20, 12))
    got = rows(spark.read.parquet(path), "symbol", "dt", "close", "loaded_at")
    assert got == [("A", d1, Decimal(9), dt.datetime(2026, 9, 20, 11)), ("A", d2, Decimal(3), dt.datetime(2026, 9, 20, 10))]


def test_merge_replaces_keys_of_the_delta_only(spark):
    d1 = dt.date(2026, 9, 1)
    target = _table(spark, [("A", dt.datetime(2026, 9, 1, 0, 0), d1, Decimal(1)),
                            ("A", dt.datetime(2026, 9, 1, 0, 1), d1, Decimal(2))])
    delta = _table(spark, [("A", dt.datetime(2026, 9, 1, 0, 1), d1, Decimal(5)),
                           ("A", dt.datetime(2026, 9, 1, 0, 2), d1, Decimal(6))])
    merged = layers.merge_incremental(target, delta, ["symbol", "minute"])
    assert [r.close for r in merged.orderBy("minute").collect()] == [Decimal(1), Decimal(5), Decimal(6)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    layers.merge_into_table(spark, path + "/t", target, ["symbol", "minute"], "dt", path + "/s0")
    layers.merge_into_table(spark, path + "/t", delta, ["symbol", "minute"], "dt", path + "/s1")
    assert rows(spark.read.parquet(path + "/t"), "close") == [(Decimal(1),), (Decimal(5),), (Decimal(6),)]


def test_bronze_layer_round_trip_and_pruning(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    clean = spark.createDataFrame(
        [("A", dt.datetime(2026, 9, 1, 0, 0), dt.date(2026, 9, 1), 1, 0, "1.0", "1.0", "1.0", "1.0", "0", "0", "0", "0"),
         ("B", dt.datetime(2026, 9, 2, 0, 0), dt.date(2026, 9, 2), 2, 3, "2.50000000", "2.5", "2.5", "2.5", "1", "1", "0",
          "0")],
        "symbol string, minute timestamp, dt date, open_time bigint, trades bigint, open string, high string, "
        "low string, close string, volume string, quote_volume string, taker_base string, taker_quote string")
    layers.write_bronze(clean, path)
    layers.write_bronze(clean.where("symbol = 'B'"), path)
    back = layers.read_layer(spark, path)
    assert rows(back, "symbol", "dt", "open") == [("A", dt.date(2026, 9, 1), "1.0"), ("B", dt.date(2026, 9, 2), "2.50000000")]
    pruned = layers.read_layer(spark, path, [dt.date(2026, 9, 2), dt.date(2026, 9, 3)])
    assert rows(pruned, "symbol") == [("B",)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        pruned.explain("formatted")
    assert "PartitionFilters: [dt" in out.getvalue() and "ReadSchema: struct<minute" in out.getvalue()


def test_a_large_date_is_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    day = spark.range(20_000).select("id", F.xxhash64("id").alias("value"), F.lit(dt.date(2026, 3, 1)).alias("dt"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20KB")
    try:
        layers.write_partitioned(day.repartition(8), path, ["dt"])
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/dt=2026-03-01/*.parquet")) > 1
    assert spark.read.parquet(path).select("id", "value", "dt").exceptAll(day).isEmpty() and spark.read.parquet(path).count() == 20_000
