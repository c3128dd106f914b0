"""Decode trade messages of the trade topic.

A message is identified by (kafka_partition, kafka_offset); the same message
landed twice is one message.  Decoding is strict: a message is a trade only if
its payload (the object under ``data`` when present, else the body itself)
carries ``s`` as a non-empty string, ``p`` and ``q`` as strings that read as
finite decimals, ``T`` and ``t`` as JSON integers and ``m`` as a JSON boolean.
Everything else is malformed and is kept apart, never stopping the job.

JSON is parsed once into a VARIANT, which keeps the JSON type of every field
(so ``"false"`` is not a boolean and ``1.0`` is not an integer) and tells
``T`` from ``t`` - a struct schema cannot hold both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import floor_time
from tickloom.schemas import PRICE, QTY

MESSAGE_ID = ["kafka_partition", "kafka_offset"]

TRADE_COLUMNS = ["kafka_partition", "kafka_offset", "symbol", "price", "qty", "event_ts",
                 "trade_id", "is_buyer_maker", "arrived_at"]

# Trade times that a timestamp of the years 1 to 9999 can hold, in milliseconds.
EARLIEST_MS, LATEST_MS = -62_135_596_800_000, 253_402_300_799_999

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _field(payload: Column, name: str, dtype: str = "variant") -> Column:
    return F.variant_get(payload, f"$.{name}", dtype)


def _json_type(payload: Column, name: str) -> Column:
    return F.schema_of_variant(_field(payload, name))


def _parsed_once(messages: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Adds ``parsed``, a VARIANT or fields read from one, as a column that is computed once per row.

    Filters on its fields stay above ``explode``.  Below it, each of their
    references to the column would compute it anew.
    """
    return messages.select("*", F.explode(F.array(parsed)).alias(name))


def with_payload(messages: DataFrame) -> DataFrame:
    """Adds ``payload``: the ``data`` value of the body when the body has that key, else the body."""
    parsed = messages.withColumn("_parsed", F.try_parse_json("body"))
    data = F.variant_get(F.col("_parsed"), "$.data", "variant")
    return _parsed_once(parsed, F.coalesce(data, F.col("_parsed")), "payload").drop("_parsed")


def _once(rows: DataFrame) -> DataFrame:
    """``rows`` of messages without copies.

    Copies are few, so that combining rows before the shuffle would only hold
    them in memory; the message id spreads them evenly.
    """
    return rows.repartition(*MESSAGE_ID).distinct()


def _typed(messages: DataFrame) -> DataFrame:
    p = F.col("payload")

    def typed(name: str, types: list[str], value: Column) -> Column:
        return F.when(_json_type(p, name).isin(types), value)

    event_ms = F.try_variant_get(p, "$.T", "bigint")
    fields = _parsed_once(messages, F.struct(
        typed("s", ["STRING"], _field(p, "s", "string")).alias("symbol"),
        typed("p", ["STRING"], _field(p, "p", "string").try_cast(PRICE)).alias("price"),
        typed("q", ["STRING"], _field(p, "q", "string").try_cast(QTY)).alias("qty"),
        typed("T", _INTEGER_TYPES, event_ms).alias("event_ms"),
        typed("t", _INTEGER_TYPES, F.try_variant_get(p, "$.t", "bigint")).alias("trade_id"),
        typed("m", ["BOOLEAN"], F.try_variant_get(p, "$.m", "boolean")).alias("is_buyer_maker"),
    ), "trade").select("kafka_partition", "kafka_offset", "msg_key", "body", "arrived_at", "trade.*")
    in_time = F.col("event_ms").between(EARLIEST_MS, LATEST_MS)
    valid = ((F.length("symbol") > 0) & F.col("price").isNotNull() & F.col("qty").isNotNull() & in_time
             & F.col("trade_id").isNotNull() & F.col("is_buyer_maker").isNotNull())
    return fields.select(
        "kafka_partition", "kafka_offset", "msg_key", "body", "arrived_at",
        F.coalesce(valid, F.lit(False)).alias("valid"), "symbol", "price", "qty",
        F.when(in_time, F.timestamp_millis("event_ms")).alias("event_ts"), "trade_id", "is_buyer_maker")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every landed row with ``valid`` and the decoded trade fields (NULL when malformed)."""
    return _typed(with_payload(messages))


def classify_once(messages: DataFrame, width_s: int, parts: int | None = None) -> DataFrame:
    """Every distinct message with ``valid``, the trade fields and ``minute``; only malformed ones keep their key and body.

    ``minute`` is the window of ``width_s`` seconds that a trade falls in or a
    malformed message arrived in.  Each symbol and window lies in one of
    ``parts`` tasks (by default as many as the session shuffles with), so that
    bars are added up where their trades are.
    """
    quarantined = [F.when(~F.col("valid"), F.col(c)).alias(c) for c in ("msg_key", "body")]
    rows = classify_messages(messages).select(*TRADE_COLUMNS, "valid", *quarantined)
    rows = rows.withColumn("minute", floor_time(F.when(F.col("valid"), F.col("event_ts")).otherwise(F.col("arrived_at")), width_s))
    return rows.repartition(*([parts] if parts else []), "symbol", "minute").distinct()


def valid_trades(messages: DataFrame) -> DataFrame:
    """Valid trades, one row per landed row: messages landed twice are still there twice."""
    return classify_messages(messages).where("valid").select(*TRADE_COLUMNS)


def decode_trades(messages: DataFrame) -> DataFrame:
    """Valid trades, one row per distinct message.

    Decoding runs on every landed row; only the small decoded rows are shuffled
    to drop messages landed twice.
    """
    return _once(valid_trades(messages))


def message_validity(messages: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, valid) per distinct message."""
    return classify_messages(messages).groupBy(*MESSAGE_ID).agg(F.max("valid").alias("valid"))


def malformed_trades(messages: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct message that is not a valid trade, body unchanged."""
    cols = ["kafka_partition", "kafka_offset", "msg_key", "body", "arrived_at"]
    # Message bodies are long and malformed ones few: only those are moved.
    return classify_messages(messages).where(~F.col("valid")).select(*cols).distinct()


def route_envelopes(messages: DataFrame) -> DataFrame:
    """Frames whose body is an object with a ``data`` object, keyed by ``data.s`` when it is a string."""
    data = F.variant_get(F.col("_parsed"), "$.data", "variant")
    s = F.variant_get(F.col("_parsed"), "$.data.s", "variant")
    route_key = F.when(F.schema_of_variant(s) == "STRING", F.variant_get(F.col("_parsed"), "$.data.s", "string"))
    framed = _parsed_once(messages, F.try_parse_json("body"), "_parsed").where(F.schema_of_variant(data).startswith("OBJECT<"))
    return _once(framed.select("kafka_partition", "kafka_offset", route_key.alias("route_key"), "body"))
