"""Stream health from heartbeat readings: per-reading checks and a report per host and check time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.broadcasts import broadcast_if_small

# A heartbeat body reads "<unix seconds> <counter>": seconds may be fractional,
# the counter is an integer.
SECONDS_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
COUNTER_TEXT = r"^[+-]?[0-9]+$"

READING_KEY = ["host", "service", "checked_at"]


def parse_heartbeat(readings: DataFrame) -> DataFrame:
    """Adds ``readable``, ``beat_s`` (double seconds) and ``counter`` (NULL when unreadable)."""
    tokens = F.split(F.trim(F.regexp_replace(F.coalesce(F.col("body"), F.lit("")), r"\s+", " ")), " ")
    n = F.when(F.trim(F.coalesce(F.col("body"), F.lit(""))) == "", F.lit(0)).otherwise(F.size(tokens))
    first, second = F.get(tokens, 0), F.get(tokens, 1)
    readable = (F.col("body").isNotNull() & (n == 2) & first.rlike(SECONDS_TEXT) & second.rlike(COUNTER_TEXT))
    beat = first.try_cast("double")
    counter = second.try_cast("bigint")
    readable = readable & beat.isNotNull() & counter.isNotNull() & ~F.isnan(beat)
    return readings.select("*", readable.alias("readable"),
                           F.when(readable, beat).alias("beat_s"), F.when(readable, counter).alias("counter"))


def heartbeat_health(readings: DataFrame, policy: DataFrame) -> DataFrame:
    """Status per reading, first rule that holds: unreadable, stale, stalled, else ok.

    Readings landed twice count once; services without a policy are ignored.
    The previous counter is that of the immediately preceding reading of the
    same host and service, NULL when that one was unreadable.  The policy
    table holds one row per service; it is broadcast when its count is small.
    """
    unique = readings.dropDuplicates(READING_KEY)
    j = unique.join(broadcast_if_small(policy), "service", "inner")
    parsed = parse_heartbeat(j)
    prev = F.lag("counter").over(Window.partitionBy("host", "service").orderBy("checked_at"))
    parsed = parsed.withColumn("_prev", prev)
    age = F.unix_micros("checked_at") / F.lit(1e6) - F.col("beat_s")
    parsed = parsed.withColumn("age_s", F.when(F.col("readable"), age))
    stalled = F.col("require_progress") & F.col("_prev").isNotNull() & (F.col("counter") <= F.col("_prev"))
    status = (F.when(~F.col("readable"), "unreadable")
              .when(F.col("age_s") > F.col("stale_s"), "stale")
              .when(stalled, "stalled")
              .otherwise("ok"))
    parsed = parsed.withColumn("status", status)
    delta = F.when((F.col("status") == "ok") & F.col("_prev").isNotNull(), F.col("counter") - F.col("_prev"))
    return parsed.select("host", "service", "checked_at", "status", "age_s", "counter", delta.alias("delta"))


def health_report(checks: DataFrame) -> DataFrame:
    """Per (host, checked_at): healthy when every reading is ok; otherwise the failing services, sorted."""
    bad = F.col("status") != "ok"
    return checks.groupBy("host", "checked_at").agg(
        F.bool_and(~bad).alias("healthy"),
        F.sort_array(F.collect_list(F.when(bad, F.col("service")))).alias("failed"),
        F.count_if(bad).alias("failures"))
