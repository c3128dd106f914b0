"""Scalar column helpers: ordering keys, exact decimals, time buckets and surrogate keys."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Arrival order of a message is (arrived_at, partition, offset).  It is packed
# into one DECIMAL(38,0) so that min_by/max_by and min keep a fixed-width
# aggregation buffer (hash aggregation with map-side combine) instead of the
# sort-based path a struct key would force.  Layout:
#   arrived_at micros (< 10^16) | partition (< 10^7) | offset (< 10^15)
_KEY = T.DecimalType(38, 0)
_PARTITION_SPAN = 10 ** 15
_TIME_SPAN = 10 ** 22


def arrival_key(arrived_at: Column | str = "arrived_at",
                partition: Column | str = "kafka_partition",
                offset: Column | str = "kafka_offset") -> Column:
    """Totally ordered arrival key; fails loudly outside the packed ranges."""
    at = F.unix_micros(_col(arrived_at))
    part = _col(partition)
    off = _col(offset)
    key = (at.cast(_KEY) * F.lit(Decimal(_TIME_SPAN)).cast(_KEY)
           + part.cast(_KEY) * F.lit(Decimal(_PARTITION_SPAN)).cast(_KEY)
           + off.cast(_KEY))
    in_range = ((at >= 0) & (at < F.lit(10 ** 16)) & (part >= 0) & (part < 10 ** 7)
                & (off >= 0) & (off < 10 ** 15))
    return F.when(in_range, key).otherwise(
        F.raise_error(F.lit("arrival key out of range: arrived_at, partition or offset")).cast(_KEY))


def trade_order(event_ts: Column | str = "event_ts", trade_id: Column | str = "trade_id") -> Column:
    """Order by trade time and then trade id, packed into one number like the arrival key."""
    return (F.unix_micros(_col(event_ts)).cast(_KEY) * F.lit(Decimal(2 * 10 ** 19)).cast(_KEY) + _col(trade_id).cast(_KEY)).cast(_KEY)


def arrival_time_of_key(key: Column | str) -> Column:
    """The arrived_at timestamp packed in an arrival key."""
    return F.timestamp_micros(F.floor(_col(key) / F.lit(Decimal(_TIME_SPAN)).cast(_KEY)).cast("bigint"))


def floor_time(ts: Column | str, width_s: int) -> Column:
    """Timestamp floored to a multiple of ``width_s`` seconds since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    width = width_s * MICROS_PER_SECOND
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))


def exact_decimal(text: Column | str, precision: int = 38, scale: int = 12, what: str = "value") -> Column:
    """Decimal of a numeric text; a non-null text that does not read as a number fails the job."""
    c = _col(text)
    parsed = c.try_cast(T.DecimalType(precision, scale))
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not a number in {what}: "), c)).cast(T.DecimalType(precision, scale))
                  ).otherwise(parsed)


def exact_int(text: Column | str, dtype: str = "int", what: str = "value") -> Column:
    c = _col(text)
    parsed = c.try_cast(dtype)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"not an integer in {what}: "), c.cast("string"))).cast(dtype)
                  ).otherwise(parsed)


def narrow(c: Column | str, precision: int, scale: int = 12) -> Column:
    """Cast to a narrower decimal before arithmetic so Spark keeps every fractional digit."""
    return _col(c).cast(T.DecimalType(precision, scale))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a - b of two DECIMAL(38,12) values with all 12 fractional digits.

    Spark's own difference of such wide decimals drops digits.  Below 10^16
    narrower operands avoid that; beyond, whole and fractional parts are
    subtracted apart and put together as text.
    """
    a, b = _col(a), _col(b)
    wide = (F.abs(a) >= 10 ** 16) | (F.abs(b) >= 10 ** 16)
    scale = 10 ** 12

    def whole(c: Column) -> Column:
        return F.when(c < 0, F.ceil(c)).otherwise(F.floor(c)).cast(_KEY)

    def fraction(c: Column) -> Column:
        return ((c % F.lit(Decimal(1))) * F.lit(Decimal(scale))).cast("bigint")

    parts = fraction(a) - fraction(b)
    carry = F.when(parts >= scale, 1).when(parts <= -scale, -1).otherwise(0)
    units, rest = (whole(a) - whole(b) + carry).cast(_KEY), parts - carry * F.lit(scale)
    borrow = F.when((units > 0) & (rest < 0), 1).when((units < 0) & (rest > 0), -1).otherwise(0)
    units, rest = (units - borrow).cast(_KEY), rest + borrow * F.lit(scale)
    text = F.concat(F.when((units < 0) | (rest < 0), "-").otherwise(""), F.abs(units).cast("string"), F.lit("."),
                    F.lpad(F.abs(rest).cast("string"), 12, "0"))
    return F.when(wide, text.cast(T.DecimalType(38, 12))).otherwise((narrow(a, 28) - narrow(b, 28)).cast(T.DecimalType(38, 12)))


def utc_instant(at: _dt.datetime) -> Column:
    """A timestamp constant; a datetime without a zone is UTC, whatever zone this process runs in."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=_dt.timezone.utc)).cast("timestamp")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL unless den > 0."""
    return F.when(_col(den) > 0, _col(num).cast("double") / _col(den).cast("double"))


def date_key(dt: Column | str) -> Column:
    """Integer YYYYMMDD of a date."""
    return F.date_format(_col(dt), "yyyyMMdd").cast("int")


def minute_key(ts: Column | str) -> Column:
    """UTC minute of day, 0 to 1439."""
    return (F.hour(_col(ts)) * 60 + F.minute(_col(ts))).cast("int")


def md5_text(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the concatenated parts."""
    return F.md5(F.concat(*[_col(p) for p in parts]))


def padded_name(dt: Column | str, pattern: str) -> Column:
    """English day or month name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(dt), pattern), 9, " ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
