"""Messages and times that are rare: lagging partitions, times out of range, large numbers, empty listings, other time zones."""

import datetime as dt
import json
import os
import subprocess
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tickloom.functions.columns import exact_difference
from tickloom.operators import bars, instruments, lateness
from tickloom.plans.landed import Landed
from tickloom.plans.warehouse import publish, publish_if_passed
from tickloom.schemas import TRADE_MESSAGES
from tickloom.sources import trades

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)


def message(partition, offset, arrived, event=None, price="2.5", **changed):
    """A made-up trade message."""
    body = {"s": "AAABBB", "p": price, "q": "3", "T": int((event or arrived).timestamp() * 1000), "t": offset, "m": True} | changed
    return partition, offset, "AAABBB", json.dumps({"data": body}), arrived


def test_times_out_of_range_are_malformed_and_high_partitions_count(spark):
    rows = [message(5000, 1, NOON), message(5000, 2, NOON, T=int(NOON.timestamp()) * 10**9), message(5000, 3, NOON, T=-(2**62))]
    messages = spark.createDataFrame(rows, TRADE_MESSAGES)
    assert [r.kafka_offset for r in trades.malformed_trades(messages).orderBy("kafka_offset").collect()] == [2, 3]
    flagged = lateness.flag_late(trades.decode_trades(messages))
    assert bars.finish_bars(bars.partial_bars(flagged)).first().trades == 1


def test_differences_of_large_volumes(spark):
    row = spark.createDataFrame([(Decimal(10**17), Decimal("0.5"))], "a decimal(38,12), b decimal(38,12)")
    assert row.select(exact_difference("a", "b")).first()[0] == Decimal(10**17) - Decimal("0.5")


def test_day_with_an_empty_listing_is_delisted(spark):
    listings = Landed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).listings
    day = listings.agg(F.min("snapshot_date")).first()[0]
    pairs = listings.where(F.col("snapshot_date") == F.lit(day)).select("symbol").limit(2)
    empty = day - dt.timedelta(days=1)
    responses = spark.createDataFrame([(day,), (empty,)], "snapshot_date date")
    found = instruments.mark_delisted(listings, pairs, responses).where(F.col("snapshot_date") == F.lit(empty)).collect()
    assert len(found) == 2 and {r.status for r in found} == {"DELISTED"}


def test_publication_replaces_the_table_and_gates_block(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    two = spark.createDataFrame([(1, "a"), (2, "b")], "date_key int, v string")
    good = spark.createDataFrame([("x", 0, True)], "test_name string, violations long, passed boolean")
    publish(two, folder + "/t", good, "t", ["date_key"])
    publish(two.where("date_key = 1"), folder + "/t", good, "t", ["date_key"])
    assert spark.read.parquet(folder + "/t").count() == 1
    w = Landed(spark, "unused")
    assert publish_if_passed(w, two, "bad", good.withColumn("passed", F.lit(False))).count() == 1
    assert publish_if_passed(w, two, "fine", good).count() == 1
    assert not Path(w.workspace.removeprefix("file:") + "/marts/bad").exists()
    assert Path(w.workspace.removeprefix("file:") + "/marts/fine").exists()


IN_OTHER_ZONE = """
import datetime as dt
from tickloom import session
from tickloom.functions.columns import utc_instant
from tickloom.operators import history
spark = session.builder("zone", "local[1]").getOrCreate()
rows = spark.createDataFrame([("a", None)], "symbol string, valid_to timestamp").withColumn("valid_from", utc_instant(dt.datetime(2026, 1, 1)))
print(history.backdate_versions(rows).selectExpr("unix_micros(valid_from) as at").first().at)
"""


def test_times_do_not_depend_on_the_process_zone():
    root = str(Path(__file__).resolve().parents[1])
    found = subprocess.run([sys.executable, "-c", IN_OTHER_ZONE], cwd=root, env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root},
                           capture_output=True, text=True, timeout=300)
    assert found.stdout.split()[-1] == "0", found.stderr[-2000:]
