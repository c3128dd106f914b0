"""Exact duplicate texts by deterministic block naming, in DataFrame functions only.

A text without its white space is cut into blocks of a fixed size.  The distinct
blocks are sorted and numbered, so that a block's name is an integer that no
other block has.  Adjacent names are then paired, the distinct pairs sorted and
numbered the same way, until one name is left for each document: two documents
have the same one exactly when their texts are equal.

Block contents are compared once, where they are sorted.  Documents find the
names of their blocks by a checksum; should two contents ever share one, all
blocks are named again with another checksum.  So there are no collisions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number

BLOCK_BYTES = 4096
WHITE_SPACE = " \t\n\x0b\f\r"


def seeded_checksum(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def blocks_of(data: Column, size: int) -> Column:
    """The bytes cut into blocks of ``size``; empty bytes are one empty block."""
    blocks = F.greatest(F.ceil(F.octet_length(data) / F.lit(size)), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows sorted by ``keys`` in each partition, with the integer ``name`` that this order gives them."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def identities(names: DataFrame) -> DataFrame:
    """(row_id, size, slot, name) reduced to (row_id, level, name): equal (level, name) means equal block sequences.

    ``size`` is the number of blocks of the text; each level halves it.
    """
    longest = names.agg(F.max("size")).first()[0] or 1
    out = names.where("size = 1").select("row_id", F.lit(0).alias("level"), "name")
    side, keys = F.col("slot") % 2, ["left_name", "right_name"]
    for level in range(1, (longest - 1).bit_length() + 1):
        pairs = (names.where("size > 1")
                 .groupBy("row_id", F.ceil(F.col("size") / 2).cast("int").alias("size"), F.floor(F.col("slot") / 2).cast("int").alias("slot"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("left_name"),
                      F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right_name")))
        of_pairs = keep(numbered(pairs.select(*keys).distinct(), keys), "pair-names")
        names = keep(pairs.join(of_pairs, keys).select("row_id", "size", "slot", "name"), "named-pairs")
        out = out.unionByName(names.where("size = 1").select("row_id", F.lit(level).alias("level"), "name"))
    return out


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES,
                     checksum: Callable[[Column, int], Column] = seeded_checksum) -> DataFrame:
    """Every row of ``documents`` with the row that stays of its group of equal texts.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty.  The longest original text stays (in code points),
    then the smallest id (null last), then the first row: of repeated rows with
    one id exactly one is kept.  Other columns of the input are ignored.
    ``checksum`` gives a block's checksum for a seed.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space) and row_id, which is unique.  An empty table gives no rows.
    """
    text = F.col(text_column)
    cut = documents.select(F.col(id_column).alias("doc_id"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                           without_space(text).cast("binary").alias("data"))
    for seed in count():
        block = cut.select(F.explode(blocks_of(F.col("data"), block_bytes)).alias("block"))
        of_blocks = keep(numbered(block.distinct(), ["block"]).select(checksum(F.col("block"), seed).alias("checksum"), "name"), "block-names")
        if of_blocks.groupBy("checksum").count().where("count > 1").isEmpty():
            break
    table = keep(with_row_number(cut.select(
        "doc_id", "chars", F.sha2("data", 256).alias("text_sha256"),
        F.transform(blocks_of(F.col("data"), block_bytes), lambda b: checksum(b, seed)).alias("checksums"))), "text-checksums")
    places = table.select("row_id", F.size("checksums").alias("size"), F.posexplode("checksums").alias("slot", "checksum"))
    names = keep(places.join(of_blocks, "checksum").select("row_id", "size", "slot", "name"), "named-blocks")

    known = keep(table.drop("checksums").join(identities(names), "row_id"), "text-names")
    order = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    groups = known.groupBy("level", "name").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return known.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("first.row_id") == F.col("row_id")).alias("kept"), "text_sha256", "row_id")
