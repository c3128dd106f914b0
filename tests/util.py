"""Builders of small input tables for the operator tests."""

import datetime as dt
from decimal import Decimal

from tickloom import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


TRADE_SCHEMA = ("kafka_partition int, kafka_offset bigint, symbol string, price decimal(18,8), qty decimal(19,8), "
                "event_ts timestamp, trade_id bigint, is_buyer_maker boolean, arrived_at timestamp")


def trades(spark, rows):
    """rows: (offset, symbol, price, qty, event_ts text, trade_id, maker, arrived_at text); partition 0."""
    data = [(0, off, sym, Decimal(str(p)), Decimal(str(q)), ts(e), tid, m, ts(a)) for off, sym, p, q, e, tid, m, a in rows]
    return spark.createDataFrame(data, TRADE_SCHEMA)


def messages(spark, rows):
    """rows: (partition, offset, key, body, arrived_at text)."""
    return spark.createDataFrame([(p, o, k, b, ts(a)) for p, o, k, b, a in rows], schemas.TRADE_MESSAGES)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
