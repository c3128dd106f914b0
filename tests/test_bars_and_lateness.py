"""Bars and late trades against plain loops over invented trades, and decoding of trade messages."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tickloom.operators import bars, lateness
from tickloom.sources import trades as trade_source

from util import TRADE_SCHEMA, messages, rows

START = dt.datetime(2026, 4, 2, 21, 40, tzinfo=dt.timezone.utc)


def invented(seed, n, symbols=3, span_s=1500):
    """Trades of a few symbols with jittered and sometimes very late arrivals, prices of uneven size."""
    pick = random.Random(seed)
    out = []
    for i in range(n):
        at = START + dt.timedelta(milliseconds=pick.randrange(span_s * 1000))
        arrived = at + dt.timedelta(milliseconds=pick.choice([3, 40, 900, 2500, 66_000, 310_000]))
        price = Decimal(pick.randrange(1, 10 ** pick.randrange(1, 12))).scaleb(-8)
        out.append((i % 2, 7000 + i, f"Q{pick.randrange(symbols)}", price, Decimal(pick.randrange(1, 9 ** 9)).scaleb(-8), at, 90_000 - i,
                    pick.random() < 0.4, arrived))
    return out


def arrival(trade):
    return trade[8], trade[0], trade[1]


def minute(trade):
    return trade[5].replace(second=0, microsecond=0)


def test_bars_match_a_loop_in_arrival_order(spark):
    data = invented(11, 500)
    want = {}
    for t in sorted(data, key=arrival):
        want.setdefault((t[2], minute(t)), []).append(t)
    got = bars.build_bars(spark.createDataFrame(data, TRADE_SCHEMA)).collect()
    assert len(got) == len(want)
    for b in got:
        seen = want[(b.symbol, b.minute.replace(tzinfo=dt.timezone.utc))]
        bought = [t for t in seen if not t[7]]
        assert (b.open, b.high, b.low, b.close) == (seen[0][3], max(t[3] for t in seen), min(t[3] for t in seen), seen[-1][3])
        assert (b.volume, b.taker_base) == (sum(t[4] for t in seen), sum(t[4] for t in bought))
        assert (b.quote_volume, b.taker_quote) == (sum(t[3] * t[4] for t in seen), sum(t[3] * t[4] for t in bought))
        assert (b.trades, b.first_trade_id, b.last_trade_id) == (len(seen), seen[0][6], seen[-1][6])


def test_late_trades_and_closed_bars_match_a_running_watermark(spark):
    data = invented(12, 400)
    reach = dt.timedelta(seconds=65)
    newest, late = START, set()
    for t in sorted(data, key=arrival):
        newest = max(newest, t[5])
        if minute(t) + reach <= newest:
            late.add(t[:2])
    table = spark.createDataFrame(data, TRADE_SCHEMA)
    flagged = lateness.flag_late(table)
    assert {(r.kafka_partition, r.kafka_offset) for r in flagged.where("late").collect()} == late and late
    closed = bars.finish_bars(bars.partial_bars(flagged.where(~F.col("late")))).where(lateness.closed_bars_filter(table))
    want = {(t[2], minute(t).replace(tzinfo=None)) for t in data if t[:2] not in late and minute(t) + reach <= newest}
    assert set(rows(closed, "symbol", "minute")) == want


def test_a_window_closes_exactly_after_the_grace_period(spark):
    def at(offset, event_ms, arrived_s):
        return (3, offset, "Q1", Decimal(2), Decimal(2), START + dt.timedelta(milliseconds=event_ms), offset, True,
                START + dt.timedelta(seconds=arrived_s))
    # 64.999 s into the window it is open, 65 s into it closed.
    data = [at(1, 64_999, 70), at(2, 12_000, 71), at(3, 65_000, 72), at(4, 12_000, 73)]
    (late,) = lateness.label_late(spark.createDataFrame(data, TRADE_SCHEMA)).collect()
    assert late.kafka_offset == 4 and late.lateness_s == 61.0  # from trade to arrival


def test_malformed_messages_are_separated(spark):
    # Made-up messages for the test: one valid trade and the kinds of junk a topic carries.
    good = '{"data":{"s":"QRZEUX","p":"41.25","q":"0.75","T":1787036700000,"t":1,"m":false}}'
    bare = '{"s":"QRZEUX","p":"41.25","q":"0.75","T":1787036700000,"t":2,"m":true}'
    bad = ['{}', '{"data": {}}', 'null', 'ping', '{"data":{"s":"QRZEUX","p":"not-a-number","q":"1","T":1,"t":3,"m":false}}',
           '{"data":{"s":"QRZEUX","p":"1","q":"1","T":1,"t":4,"m":"false"}}',
           '{"data":{"s":"QRZEUX","p":"nan","q":"1","T":1,"t":5,"m":false}}',
           '{"data":{"s":"","p":"1","q":"1","T":1,"t":6,"m":false}}',
           '{"data":{"s":"QRZEUX","p":"1","T":1,"t":7,"m":false}}',
           '{"data":{"s":"QRZEUX","p":"1","q":"1","T":1.5,"t":8,"m":false}}',
           '{"data":{"s":"QRZEUX","p":"1","q":"1","T":1,"t":9,"m":null}}',
           '{"data":{"s":"QRZEUX","p":1,"q":"1","T":1,"t":10,"m":false}}',
           '{"result":null,"id":1}', '{"data":{"s":"QRZEUX","p":"1"', None]
    m = messages(spark, [(0, 1, "QRZEUX", good, "2026-04-02 00:00:00"), (0, 1, "QRZEUX", good, "2026-04-02 00:00:00"),
                         (0, 2, "QRZEUX", bare, "2026-04-02 00:00:01")] +
                 [(1, 10 + i, None, b, "2026-04-02 00:00:02") for i, b in enumerate(bad)])
    decoded = trade_source.decode_trades(m)
    assert rows(decoded, "kafka_offset", "trade_id", "is_buyer_maker") == [(1, 1, False), (2, 2, True)]
    (first,) = decoded.where("kafka_offset = 1").collect()
    assert first.event_ts == dt.datetime(2026, 8, 18, 7, 5) and first.price == Decimal("41.25")
    assert trade_source.malformed_trades(m).count() == len(bad)
    keyed = trade_source.route_envelopes(m)
    assert rows(keyed, "kafka_partition", "kafka_offset") == [(0, 1), (1, 11), (1, 14), (1, 15), (1, 16), (1, 17),
                                                              (1, 18), (1, 19), (1, 20), (1, 21)]
