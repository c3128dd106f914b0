"""Packing documents into sequences of equal length with balanced attention cost.

Training on a piece of n tokens costs a linear part and a quadratic one for
attention.  Whole sequences are cut from long documents first.  The remaining
pieces are dealt at random into groups; within a group the costliest piece goes
first, each to the sequence with the lowest cost so far that has room for it.
When no sequence has room for a whole piece, it is cut to fill the emptiest ones,
so that at most one sequence of a group is not full.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import keep
from tickloom.llm.words import buffers, slices

GROUP_TOKENS = 1 << 21


def attention_cost(tokens: int, capacity: int) -> float:
    """Linear plus quadratic cost of one piece; both parts are equal for a piece that fills a sequence."""
    return tokens + tokens * tokens / capacity


def balanced(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (item, start, length, sequence, offset) that place every token of the items.

    Uses as few sequences as the tokens need.  Items are at most ``capacity`` long.
    """
    count = -(-sum(lengths) // capacity)
    room, out = [capacity] * count, []
    by_cost = [(0.0, s) for s in range(count)]
    by_room: list[tuple[int, int, float]] = []  # sequences that an earlier, longer piece didn't fit
    # What is left of a cut piece queues up again, so that lengths only fall and
    # a sequence set aside for lack of room returns at most once.
    queue = [(-length, item, 0) for item, length in enumerate(lengths) if length]
    heapq.heapify(queue)
    while queue:
        left, item, start = heapq.heappop(queue)
        left = -left
        while by_room and -by_room[0][0] >= left:
            _, s, cost = heapq.heappop(by_room)
            heapq.heappush(by_cost, (cost, s))
        while by_cost and room[by_cost[0][1]] < left:
            cost, s = heapq.heappop(by_cost)
            heapq.heappush(by_room, (-room[s], s, cost))
        if by_cost:
            cost, s = heapq.heappop(by_cost)
        else:
            _, s, cost = heapq.heappop(by_room)
        part = min(left, room[s])
        out.append((item, start, part, s, capacity - room[s]))
        room[s] -= part
        if room[s]:
            heapq.heappush(by_cost, (cost + attention_cost(part, capacity), s))
        if part < left:
            heapq.heappush(queue, (part - left, item, start + part))
    return out


def tokenized(documents: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Full sequences and one rest of every document (doc_id, text), with the checksum of their ids and the rest's ids."""
    shipped = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tickloom.llm.tokens import encoder  # not every use of this module needs the tokenizers library

        encode = encoder(shipped.value).encode
        for batch in batches:
            column = batch.column("text")
            data, offsets = buffers(column)
            names = batch.column("doc_id").to_pylist()
            for lo, hi in slices(offsets):
                ids, begins = encode(column.slice(lo, hi - lo), data, offsets[lo:hi + 1])
                rows = []
                for i in range(hi - lo):
                    raw = np.append(ids[begins[i]:begins[i + 1]], np.uint32(end_id)).astype("<u4").tobytes()
                    total = len(raw) // 4
                    for start in range(0, total, capacity):
                        part = raw[4 * start:4 * (start + capacity)]
                        full = len(part) == 4 * capacity
                        rows.append((names[lo + i], start, len(part) // 4, zlib.crc32(part), total, None if full else part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.binary()], strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return documents.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def packed(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, id_column: str = "doc_id",
           text_column: str = "text", group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Every token of every row placed in a sequence of at most ``capacity`` tokens.

    A row's tokens are the ids of its text (null: empty) by the tokenizer file
    ``tokenizer``, then ``end_id``; so an empty text is one token.  Repeated rows
    and null ids are packed like any other.  An empty table gives no rows.

    Returns one row per piece: doc_id, start (tokens of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (place in the sequence; a sequence's pieces leave no gap).
    """
    source = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = keep(tokenized(source, Path(tokenizer).read_text(), capacity, end_id), "pieces")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    full = pieces.where("ids is null").select(
        *columns, (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rests = pieces.where("ids is not null")
    groups = max(1, -(-(rests.agg(F.sum("length")).first()[0] or 0) // group_tokens))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(x, "ascending") for x in ("doc_id", "start", "ids_crc32")])
        docs, starts, totals, ids, group = (table.column(x).to_pylist() for x in ("doc_id", "start", "doc_tokens", "ids", "group"))
        rows = []
        for item, start, length, sequence, offset in balanced(table.column("length").to_pylist(), capacity):
            checksum = zlib.crc32(ids[item][4 * start:4 * (start + length)])
            rows.append((docs[item], starts[item] + start, length, checksum, totals[item], 2 * ((group[item] << 32) + sequence) + 1, offset))
        return pa.table([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=[*columns, "sequence_id", "offset"])

    dealt = rests.withColumn("group", F.pmod(F.xxhash64("doc_id", "doc_tokens", "ids_crc32"), F.lit(groups)))
    return full.unionByName(dealt.groupBy("group").applyInArrow(pack, full.schema))
