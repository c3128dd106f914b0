"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, over again where its
target is more than it holds, and the target is cut into blocks of equal numbers
of words.  The points of the van der Corput sequence, mapped through the sources'
cumulative numbers of blocks, deal out the slots of the mix, so that every
stretch of it holds the sources in nearly their final shares.  The n-th slot of a
source takes its n-th block.  Blocks divide each target exactly, so a source
reaches it however small it is beside the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number

MOST_REPEATS = 3
SHELVES = 1024
BLOCK_WORDS = 4096
STRETCH = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, size) rows to one row per source with its target in words.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes; a target stops at ``most_repeats`` times the source's
    size and the excess goes to the others by weight.  Returns source,
    source_no, source_size and target.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("source_no", F.row_number().over(named) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
             .withColumn("most", F.col("source_size") * most_repeats))
    # Sources reach their limit in the order of limit / weight: the first one
    # that the remaining words don't fill sets the level for all after it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    table = (table.withColumn("place", F.row_number().over(order))
             .withColumn("full_before", F.sum("most").over(order) - F.col("most"))
             .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight"))
             .withColumn("total", F.sum("source_size").over(everything))
             .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("weight_left"))
             .withColumn("level", F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("place"))).over(everything))
             .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))))
    return table.select("source", "source_no", "source_size", "target")


def placed(sizes: DataFrame, seed: int) -> DataFrame:
    """``sizes`` (row_id, doc_id, source_no, size) with ``start``, the words before the row in its source's shuffled order.

    The order is cut into shelves whose totals are summed first, so the rows of
    a large source need not pass through one task.
    """
    shuffled = sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("shelf", F.shiftright("draw", 54) + SHELVES // 2)
    totals = shuffled.groupBy("source_no", "shelf").agg(F.sum("size").alias("held"))
    before = totals.withColumn("before", F.sum("held").over(Window.partitionBy("source_no").orderBy("shelf")) - F.col("held")).drop("held")
    inside = Window.partitionBy("source_no", "shelf").orderBy("draw", "doc_id", "size", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (shuffled.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(before, ["source_no", "shelf"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("draw", "shelf", "before", "inside"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source_no, wanted) to the slots of the mix: source_no, block (from 0) and ``turn``, the slot's place in the mix.

    A source gets one slot for each block of at most ``block_words`` words.  The
    sequence runs over a power of two of points, at least one for each block; so
    every source's share of the unit interval holds enough of them, and its
    surplus ones at the end are left out.  Turns are unique, with gaps.
    """
    everything = Window.partitionBy()
    shares = (targets.where("wanted > 0").select("source_no", F.ceil(F.col("wanted") / block_words).alias("blocks"))
              .withColumn("total", F.sum("blocks").over(everything))
              .withColumn("before", F.sum("blocks").over(Window.orderBy("source_no")) - F.col("blocks"))
              .withColumn("bits", F.length(F.bin(F.col("total") - 1))))
    point = lambda blocks: F.expr(f"(cast({blocks} as decimal(20, 0)) * shiftleft(1L, bits) + total - 1) div total")
    shelves = (shares.select("source_no", "blocks", "bits", point("before").alias("low"), (point("before + blocks") - 1).alias("high"))
               .withColumn("shelf", F.explode(F.expr(f"sequence(low div {STRETCH}, high div {STRETCH})"))).repartition("source_no", "shelf"))
    points = shelves.withColumn("point", F.explode(F.sequence(
        F.greatest("low", F.col("shelf") * STRETCH), F.least("high", F.col("shelf") * STRETCH + STRETCH - 1))))
    # The sequence's n-th point is n with its binary digits reversed; this reads n from the point.
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    slots = points.select("source_no", "blocks", turn.alias("turn")).withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    # Ranks are counted in stretches whose totals are summed first, so a large source is no single task.
    counts = slots.groupBy("source_no", "stretch").agg(F.count(F.lit(1)).alias("slots"))
    earlier = counts.select("source_no", "stretch", (F.sum("slots").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("slots")).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("turn")) - 1
    return (slots.withColumn("inside", inside).join(earlier, ["source_no", "stretch"])
            .withColumn("block", F.col("earlier") + F.col("inside")).where("block < blocks").select("source_no", "block", "turn"))


def pieces(rows: DataFrame, slots: DataFrame, most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: row_id, ``first`` word and number of ``words`` of each piece of a document, with the ``turn`` it comes in.

    ``rows`` (row_id, source_no, size, source_size, wanted, start) are cut where
    their source's blocks end.
    """
    cut = (rows.where("size > 0").withColumn("blocks", F.ceil(F.col("wanted") / block_words))
           .withColumn("even", F.expr("wanted div blocks")).withColumn("longer", F.expr("wanted % blocks"))
           .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
           .withColumn("low", F.col("lap") * F.col("source_size") + F.col("start"))
           .withColumn("high", F.least(F.col("low") + F.col("size"), "wanted")).where("low < high"))
    # The first ``longer`` blocks hold one word more than the others.
    block_of = lambda word: F.expr(f"if({word} < longer * (even + 1), ({word}) div (even + 1), longer + ({word} - longer * (even + 1)) div even)")
    begin = lambda block: block * F.col("even") + F.least(block, "longer")
    cut = cut.withColumn("block", F.explode(F.sequence(block_of("low"), block_of("high - 1"))))
    first, end = F.greatest("low", begin(F.col("block"))), F.least("high", begin(F.col("block") + 1))
    return cut.join(slots, ["source_no", "block"]).select(
        "row_id", "turn", "size", (first - F.col("low")).alias("first"), (end - first).alias("words"))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """How much of every row the mix takes.

    Size is the number of words (runs without ASCII white space; null: 0).  All
    sources, null as one of them, share the total size by ``source_targets``.
    Rows without words are never taken.  Repeated rows count one by one; the
    result depends on the rows only, so reruns agree.  An empty table gives no rows.

    Returns doc_id, size, source_size, target, taken (words, repeats counted),
    copies (how often the mix takes the row's middle word, for callers that
    repeat whole documents; at least 1 for the first document of a source) and row_id.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    rows = keep(with_row_number(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size"))), "document-sizes")
    targets = keep(source_targets(rows, weights), "source-targets")
    numbered = rows.join(targets.select(F.col("source").alias("of"), "source_no", "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
    wanted = F.when(F.col("source_size") > 0, F.greatest(F.round("target").cast("long"), F.lit(1))).otherwise(0)
    rows = keep(placed(numbered, seed).withColumn("wanted", wanted), "placed-rows")
    mix = pieces(rows, schedule(targets.withColumn("wanted", wanted)))
    middle = F.floor(F.col("size") / 2)
    amounts = mix.groupBy("row_id").agg(
        F.sum("words").alias("taken"), F.count_if((F.col("first") <= middle) & (middle < F.col("first") + F.col("words"))).alias("copies"))
    at_least = ((F.col("start") == 0) & (F.col("size") > 0)).cast("long")
    return rows.join(amounts, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.greatest(F.coalesce("copies", F.lit(0)), at_least).cast("int").alias("copies"), "row_id")
