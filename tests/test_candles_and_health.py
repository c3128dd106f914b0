"""Candle cleaning, completeness, the ingest gate and heartbeat health on invented inputs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tickloom.operators import candles, health

from util import rows, ts

DAY = dt.date(2026, 2, 27)


def test_clean_candles_match_a_loop(spark):
    """Random fetches of random pages that overlap, repeat and reach into the neighbouring days."""
    pick = random.Random(21)
    midnight = int(ts("2026-02-27 00:00:00").timestamp() * 1000)
    pages, want = [], {}
    for symbol in ("ZOLX", "PIMX", "KEFX"):
        for fetch in range(pick.randrange(1, 4)):
            fetched, kept = ts(f"2026-02-28 0{fetch + 2}:10:00"), {}
            for page in range(pick.randrange(1, 4)):
                opens = [midnight + 60_000 * pick.choice([-1, 1440, *range(pick.randrange(1, 30))]) for _ in range(12)]
                candle = [[o, f"{page}.{i}", "9", "1", "2", "3", o + 59_999, "4", 5, "1", "2", "0"] for i, o in enumerate(opens)]
                pages += [(symbol, DAY, page, fetched, json.dumps(candle))] * pick.randrange(1, 3)
                for i, o in enumerate(opens):
                    if 0 <= o - midnight < 86_400_000:
                        kept.setdefault(o, f"{page}.{i}")
            want[symbol] = kept
    table = spark.createDataFrame(pages, "symbol string, dt date, page int, fetched_at timestamp, body string").repartition(3)
    got = rows(candles.dedupe_candles(table), "symbol", "open_time", "open")
    assert got == sorted((s, o, first) for s, kept in want.items() for o, first in kept.items())


def test_days_count_against_the_minutes_gone_by(spark):
    as_of = dt.datetime(2026, 2, 28, 14, 45)
    cells = spark.createDataFrame([(s, DAY + dt.timedelta(days=d)) for s in ("ZOLX", "PIMX") for d in range(3)], "symbol string, dt date")
    held = [("ZOLX", DAY + dt.timedelta(days=d), dt.datetime(2026, 2, 27, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=d, minutes=m))
            for d, n in ((0, 33), (1, 885)) for m in range(n)]
    table = spark.createDataFrame(held, "symbol string, dt date, minute timestamp")
    got = rows(candles.summarise_days(table, cells, as_of), "symbol", "dt", "rows", "expected", "complete", "missing")
    days = [DAY + dt.timedelta(days=d) for d in range(3)]
    assert got == [("PIMX", days[0], 0, 1440, False, 1440), ("PIMX", days[1], 0, 885, False, 885), ("PIMX", days[2], 0, 0, True, 0),
                   ("ZOLX", days[0], 33, 1440, False, 1407), ("ZOLX", days[1], 885, 885, True, 0), ("ZOLX", days[2], 0, 0, True, 0)]


def test_gate_compares_in_whole_minutes(spark):
    data = [("ZOLX", DAY, have, 360) for have in (324,)] + [("PIMX", DAY, 360, 360)]
    data += [(s, DAY + dt.timedelta(days=1), have, 360) for s, have in (("ZOLX", 323), ("PIMX", 2), ("KEFX", 360))]
    data += [("ZOLX", DAY + dt.timedelta(days=2), 0, 0)]
    gate = candles.completeness_gate(spark.createDataFrame(data, "symbol string, dt date, rows bigint, expected int"), threshold_pct=90)
    assert [tuple(r) for r in gate.orderBy("dt").collect()] == [
        (DAY, True, 2, 684, []), (DAY + dt.timedelta(days=1), False, 3, 685, ["PIMX", "ZOLX"])]


def test_heartbeats_are_judged_in_order(spark):
    """A watcher whose counter must rise, checked every ten minutes: (minute, body after the beat's age, status, delta)."""
    policy = spark.createDataFrame([("watcher", 45.0, True), ("sleeper", 45.0, False)], "service string, stale_s double, require_progress boolean")
    steps = [(0, (4, "71"), "ok", None), (10, (4, "88"), "ok", 17), (20, (45, "88"), "stalled", None), (30, (45.5, "97"), "stale", None),
             (40, None, "unreadable", None), (50, (1, "12"), "ok", None), (60, (1, "12 12"), "unreadable", None), (70, (1, "x"), "unreadable", None)]
    log = []
    for service in ("watcher", "sleeper"):
        for at, beat, _, _ in steps:
            checked = START_CHECKS + dt.timedelta(minutes=at)
            log.append(("box", service, checked, beat and f" {checked.timestamp() - beat[0]}\t{beat[1]}\n"))
    log += [log[1], ("box", "stranger", START_CHECKS, "1 1")]
    table = spark.createDataFrame(log, "host string, service string, checked_at timestamp, body string")
    got = health.heartbeat_health(table, policy).orderBy("service", "checked_at").collect()
    assert [(r.status, r.delta) for r in got if r.service == "watcher"] == [(status, delta) for _, _, status, delta in steps]
    # Without the duty to make progress a standing counter is fine.
    assert [(r.status, r.delta) for r in got if r.service == "sleeper"][2] == ("ok", 0) and len(got) == 16
    report = {r.checked_at.minute: r for r in health.health_report(health.heartbeat_health(table, policy)).where(
        F.hour("checked_at") == START_CHECKS.hour).collect()}
    assert report[5].healthy and report[5].failed == []
    assert (report[25].healthy, report[25].failed, report[25].failures) == (False, ["watcher"], 1)
    assert report[45].failed == ["sleeper", "watcher"]


START_CHECKS = dt.datetime(2026, 2, 27, 18, 5, tzinfo=dt.timezone.utc)
