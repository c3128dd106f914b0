"""Lateness quantiles within their rank bound, duplicate deliveries and emit latency."""

import math

from tickloom.plans import jobs
from tickloom.plans.landed import Landed

from sample_data import data_root


def test_lateness_quantiles_within_rank_bound(spark):
    root = data_root("sf0.01")
    w = Landed(spark, root)
    late = {}
    for r in w.late.select("symbol", "lateness_s").collect():
        late.setdefault(r.symbol, []).append(r.lateness_s)
    got = {r.symbol: r for r in jobs.late_trade_lateness_quantiles(spark, root).collect()}
    assert set(got) == set(late)
    for sym, values in late.items():
        values.sort()
        n = len(values)
        row = got[sym]
        assert row.late_count == n and row.max_lateness_s == values[-1]
        for q, v in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack, (sym, q, v)


def test_emit_latency_is_after_the_window_and_grace(spark):
    lat = jobs.bar_emit_latency(spark, data_root("sf0.001"))
    rows = lat.collect()
    assert rows and all(r.latency_s is not None and r.latency_s >= 5.0 for r in rows)
