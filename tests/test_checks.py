"""Each data check finds a planted fault and nothing else; the time dimension and wide differences are exact."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickloom.functions.columns import exact_difference
from tickloom.operators import marts, quality
from tickloom.schemas import MEASURES

from util import rows

FACT = "symbol string, minute timestamp, date_key int, symbol_version_key string"
AT = dt.datetime(2026, 5, 3, 4, 0)


@pytest.fixture(scope="module")
def fact(spark):
    """Two days of three minutes for two symbols."""
    data = [(s, AT + dt.timedelta(days=d, minutes=m), 20260503 + d, s + "-1") for s in ("ZOLX", "PIMX") for d in range(2) for m in range(3)]
    return spark.createDataFrame(data, FACT)


def test_missing_values_and_exemptions(spark):
    dim = spark.createDataFrame([("A", "OPEN", None, None), ("B", "GONE", None, "x"), ("C", "OPEN", "USDX", "x")],
                                "symbol string, status string, quote string, key string")
    found = quality.check_not_null(dim, ["symbol"], ["quote", "key"], exempt={"quote": F.col("status") == "GONE"})
    assert rows(found) == [("A", "key"), ("A", "quote")]


def test_keys_without_a_dimension_row(spark, fact):
    dim = spark.createDataFrame([("ZOLX-1",), ("ZOLX-1",), (None,)], "key string")
    child = fact.withColumn("symbol_version_key", F.when(F.minute("minute") > 0, F.col("symbol_version_key")))  # null keys are no fault
    found = quality.check_relationship(child, "symbol_version_key", dim, "key", ["symbol", "minute"])
    assert rows(found) == [("PIMX", AT + dt.timedelta(days=d, minutes=m), "symbol_version_key") for d in range(2) for m in (1, 2)]


def test_incomplete_days_before_the_newest(fact):
    lost = fact.where(~((F.col("symbol") == "PIMX") & (F.minute("minute") == 1)))
    assert rows(quality.check_complete_days(lost, 3)) == [("PIMX", 20260503, 2, 1)]
    assert quality.check_complete_days(fact, 3).count() == 0


def test_rows_lost_between_raw_and_fact(fact):
    assert quality.check_fact_covers_raw(fact, fact).count() == 0
    assert rows(quality.check_fact_covers_raw(fact, fact.where("symbol = 'ZOLX'"))) == [(12, 6, 6)]
    assert rows(quality.check_fact_covers_raw(fact, fact.limit(0))) == [(12, 0, 12)]


def test_minute_in_two_dates(fact):
    moved = fact.unionByName(fact.where(F.col("minute") == F.lit(AT)).where("symbol = 'ZOLX'").withColumn("date_key", F.lit(20260502)))
    assert rows(quality.check_minute_in_one_date(moved)) == [("ZOLX", AT, 2)]
    assert quality.check_minute_in_one_date(fact.unionByName(fact)).count() == 0


def test_two_current_versions(spark):
    dim = spark.createDataFrame([("A", True), ("A", False), ("B", True), ("B", True)], "symbol string, is_current boolean")
    assert rows(quality.check_one_current_version(dim)) == [("B", 2)]


def test_audit_counts_each_planted_fault(spark):
    sound = {"symbol": "ZOLX", "minute": AT, "dt": AT.date(), "trades": 4} | {m: Decimal(5) for m in MEASURES}
    faults = [{}, {"minute": AT + dt.timedelta(minutes=1), "high": Decimal(4)}, {"minute": AT + dt.timedelta(minutes=2), "volume": None},
              {"minute": AT + dt.timedelta(minutes=3), "trades": -1}, {"minute": AT + dt.timedelta(minutes=3)}]
    schema = "symbol string, minute timestamp, dt date, trades int, " + ", ".join(f"{m} decimal(38,12)" for m in MEASURES)
    table = spark.createDataFrame([tuple((sound | f).values()) for f in faults], schema)
    report = {r.check_name: (r.violations, r.passed) for r in quality.audit_table(table).collect()}
    failing = {name: n for name, (n, passed) in report.items() if not passed}
    assert sum(failing.values()) == 6 and {k: failing[k] for k in ("high_ge_low", "high_ge_open", "high_ge_close", "not_null_volume", "trades_nonneg")} \
        == dict.fromkeys(["high_ge_low", "high_ge_open", "high_ge_close", "not_null_volume", "trades_nonneg"], 1)


def test_time_dimension_has_every_minute(spark):
    found = {r.minute_key: r for r in marts.dim_time(spark).collect()}
    assert sorted(found) == list(range(1440))
    for key, r in found.items():
        hour = key // 60
        assert (r.hour_utc, r.minute_of_hour, r.time_utc, r.is_hour_start) == (hour, key % 60, f"{hour:02d}:{key % 60:02d}", key % 60 == 0)
        assert r.session == ("asia" if hour < 8 else "europe" if hour < 16 else "americas") and r.is_overlap_hour == (13 <= hour < 17)


def test_differences_keep_twelve_digits_at_any_size(spark):
    values = ["0", "0.000000000001", "-7.5", "9999999999999999.999999999999", "10000000000000000.000000000001", "-10000000000000000.5",
              "12345678901234567890123.123456789012", "-99999999999999999999999.000000000009"]
    pairs = [(Decimal(a), Decimal(b)) for a in values for b in values]
    table = spark.createDataFrame(pairs, "a decimal(38,12), b decimal(38,12)")
    import decimal
    with decimal.localcontext(prec=60):
        for r in table.withColumn("d", exact_difference("a", "b")).collect():
            assert r.d == r.a - r.b, (r.a, r.b)
