"""Work on the trade topic stays in small tasks, and each message is parsed once."""
from tickloom.sources.trades import classify_once, malformed_trades, route_envelopes
from util import messages, rows

MADE_UP = [(0, 1, None, '{"data":{"s":"AB"}}', "2026-03-01 10:00:00"), (0, 1, None, '{"data":{"s":"AB"}}', "2026-03-01 10:00:00"),
           (0, 2, None, '{"data":1}', "2026-03-01 10:00:01"), (0, 3, None, None, "2026-03-01 10:00:02")]


def test_quarantine_parses_each_body_once(spark):
    found = malformed_trades(messages(spark, MADE_UP))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert sorted(r.kafka_offset for r in found.collect()) == [1, 2, 3]


def test_frames_are_not_gathered_before_the_shuffle(spark):
    found = route_envelopes(messages(spark, MADE_UP))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("Exchange hashpartitioning", 1)[1]
    assert [tuple(r) for r in found.collect()] == [(0, 1, "AB", '{"data":{"s":"AB"}}')]


def test_trades_of_a_bar_are_not_moved_again(spark):
    bars = classify_once(messages(spark, MADE_UP), 60, 5).groupBy("symbol", "minute").count()
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
