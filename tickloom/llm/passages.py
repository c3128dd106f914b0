"""Repeated passages of words, wherever they begin or end in a line.

Winnowing: of the short word runs inside each passage of the given length, the
one with the smallest hash is the passage's mark, so equal passages have equal
marks.  Neighbouring passages mostly share one.  Where a mark stands in several
places, the match is extended both ways over all passages that share it: if the
whole stretch equals an earlier one, all of it is repeated.  Only the first place
of each different stretch is compared passage by passage.  Later copies are
deleted.  Words are hashed with numpy inside the tasks that read the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import lines
from tickloom.llm.tables import keep, numbered_in_files
from tickloom.llm.words import AS_WRITTEN, BASE, U64, Words, buffers, mixed, slices, words

MARK_WORDS = 16
SPACE = " \t\n\x0b\x0c\r"
PLACE_BITS = (1 << 32) - 1


def _hashed(column: pa.Array, run_words: int) -> Iterator[tuple[int, int, Words]]:
    """Words of ranges ``(lo, hi, words)`` of texts that hold at least one passage together."""
    data, offsets = buffers(column)
    for lo, hi in slices(offsets):
        found = words(data, offsets[lo:hi + 1], AS_WRITTEN)
        if len(found.hashes) >= run_words:
            yield lo, hi, found


def _chained(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a + b * U64(BASE))


def windowed(values: np.ndarray, length: int, join: Callable) -> np.ndarray:
    """``join`` over every ``length`` consecutive values, by joining ever longer windows in pairs, the last two overlapping."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = join(values[:-step], values[step:])
        size += step
    return values


def _place(at: str) -> Column:
    """Where words stand, in the order in which the first copy stays."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id", F.col(at).alias("at"))


def passage_marks(rows: DataFrame, run_words: int) -> DataFrame:
    """(row_id, doc_id, text) to every mark: the hash of its words, the passages from ``low`` to ``high`` that share it,
    and the hash of the ``stretch`` of words that these passages cover."""
    length = min(MARK_WORDS, (run_words + 2) // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, found in _hashed(batch.column("text"), run_words):
                short, whole = windowed(found.hashes, length, _chained), windowed(found.hashes, run_words, _chained)
                # Half of the hash with the place below: the leftmost of equal ones is the smallest.
                codes = short & ~U64(PLACE_BITS) | np.arange(len(short), dtype=U64)
                least = (windowed(codes, run_words - length + 1, np.minimum) & U64(PLACE_BITS)).astype(np.int64)
                text = np.repeat(np.arange(hi - lo), np.diff(found.first))[:len(least)]
                inside = np.flatnonzero(np.arange(len(least)) + run_words <= found.first[text + 1])
                if not len(inside):
                    continue
                least, text = least[inside], text[inside]
                begins = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
                low, high = inside[begins], inside[np.append(begins[1:], len(inside)) - 1]
                text, start = text[begins], found.first[text[begins]]
                stretch = _chained(_chained(whole[low], whole[high]), (high - low).astype(U64))
                part = batch.select(["row_id", "doc_id"]).take(pa.array(text + lo))
                numbers = [pa.array((low - start).astype(np.int32)), pa.array((high - start).astype(np.int32)),
                           pa.array(short[least[begins]].view(np.int64)), pa.array(stretch.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*part.columns, *numbers], ["row_id", "doc_id", "low", "high", "mark", "stretch"])

    return rows.select("row_id", F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "row_id long, doc_id long, low int, high int, mark long, stretch long")


def passages_at(rows: DataFrame, run_words: int) -> DataFrame:
    """(row_id, doc_id, text, starts) to row_id, doc_id and the place ``at`` and ``hash`` of the passage at each start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, found in _hashed(batch.column("text"), run_words):
                part = batch.slice(lo, hi - lo)
                starts = part.column("starts")
                at, text = starts.flatten(), np.repeat(np.arange(hi - lo), starts.value_lengths().to_numpy(zero_copy_only=False))
                hashes = windowed(found.hashes, run_words, _chained)[found.first[text] + at.to_numpy()]
                ids = part.select(["row_id", "doc_id"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*ids.columns, at, pa.array(hashes.view(np.int64))], ["row_id", "doc_id", "at", "hash"])

    return rows.select("row_id", F.col("doc_id").cast("long").alias("doc_id"), "text", "starts").mapInArrow(
        run, "row_id long, doc_id long, at int, hash long")


def repeated_passages(rows: DataFrame, run_words: int) -> DataFrame:
    """(row_id, doc_id, text) to row_id and ``starts``: the sorted places of all passages of ``run_words`` words that stand earlier."""
    marks = keep(passage_marks(rows, run_words), "passage-marks")
    stretches = marks.groupBy("mark", "stretch").agg(F.min(_place("low")).alias("first"), F.max(_place("low")).alias("final"), F.max(F.col("high") - F.col("low")).alias("more"))
    stretches = keep(stretches, "stretches")
    copied = stretches.where("first < final").select("stretch", "mark", "first")
    later = marks.join(copied, ["mark", "stretch"]).where(_place("low") > F.col("first")).select("row_id", "low", "high")

    several = stretches.groupBy("mark").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1")
    different = (stretches.join(several, "mark", "left_semi").groupBy("first.row_id")
                 .agg(F.collect_list(F.struct(F.col("first.at").alias("low"), "more")).alias("spans")))
    starts = F.flatten(F.transform("spans", lambda x: F.sequence(x["low"], x["low"] + x["more"])))
    single = rows.join(different, "row_id").select("row_id", "doc_id", "text", starts.alias("starts"))
    passages = keep(passages_at(single, run_words), "passages")
    first = keep(passages.groupBy("hash").agg(F.min(_place("at")).alias("first"), F.max(_place("at")).alias("final"))
                 .where("first < final").select("hash", "first"), "first-passages")
    again = passages.join(first, "hash").where(_place("at") > F.col("first")).select("row_id", F.col("at").alias("low"), F.col("at").alias("high"))
    spans = later.unionByName(again).groupBy("row_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return spans.select("row_id", F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda x: F.sequence(x["low"], x["high"]))))).alias("starts"))


def _without_passages(rows: DataFrame, run_words: int) -> DataFrame:
    """``rows`` with a column ``cut``: the text less the words of the passages at ``starts``; line ends stay."""
    begins = F.filter("starts", lambda s, j: (j == 0) | (s - F.get("starts", j - 1) > run_words))
    ends = F.transform(F.filter("starts", lambda s, j: (j == F.size("starts") - 1) | (F.get("starts", j + 1) - s > run_words)), lambda s: s + run_words)
    pieces = F.split(F.ltrim("text", F.lit(SPACE)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = lambda a, b: F.array_join(F.slice("pieces", a + 1, b - a), "")
    since = lambda j: F.when(j == 0, 0).otherwise(F.get("ends", j - 1))
    cut = F.concat(
        F.regexp_extract("text", r"^[\x20\x09-\x0D]*", 0),
        F.array_join(F.transform("begins", lambda b, j: F.concat(part(since(j), b), F.regexp_replace(part(b, F.get("ends", j)), r"[^\n]+", ""))), ""),
        part(F.element_at("ends", -1), F.size("pieces")))
    others = [c for c in rows.columns if c != "starts"]
    return (rows.select(*others, "starts", F.when(F.col("starts").isNotNull(), pieces).alias("pieces"), begins.alias("begins"), ends.alias("ends"))
            .select(*others, F.when(F.col("starts").isNotNull(), cut).otherwise(F.col("text")).alias("cut")))


def without_repeats(documents: DataFrame, run_lines: int = lines.RUN_LINES, run_words: int = lines.RUN_WORDS) -> DataFrame:
    """Every row (doc_id, text) with its text less all runs of lines and passages of words that stand earlier.

    Lines go as in ``lines.without_repeated_lines``.  Words go when they lie in a
    passage of at least ``run_words`` words that occurs earlier, by doc_id (null
    last) and place, whatever white space stands between its words; lines left
    without words go too.  Both are looked up in the whole texts.  Null texts
    count as empty; an empty table gives no rows.

    Returns doc_id, text, n_lines and n_removed (lines).
    """
    number = "row_id"
    while number in documents.columns:
        number = f"_{number}"
    rows = numbered_in_files(documents, number).select(
        F.col(number).alias("row_id"), "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    in_lines = lines.repeated_lines(rows, run_lines, run_words).select("row_id", "gone", F.lit(None).cast("array<int>").alias("starts"))
    in_words = repeated_passages(rows, run_words).select("row_id", F.lit(None).cast("array<int>").alias("gone"), "starts")
    found = in_lines.union(in_words).groupBy("row_id").agg(
        F.first("gone", ignorenulls=True).alias("gone"), F.first("starts", ignorenulls=True).alias("starts"))
    split = lambda x: F.split(x, "\n", -1)
    blank = lambda x: F.trim(x, F.lit(SPACE)) == ""
    emptied = F.array_compact(F.transform("after", lambda x, i: F.when(blank(x) & ~blank(F.get("before", i)), i)))
    gone = F.array_union(F.coalesce("gone", F.array().cast("array<int>")), emptied)
    left = F.array_except(F.sequence(F.lit(0), F.size("after") - 1), "gone")
    touched = F.col("gone").isNotNull()
    cut = _without_passages(rows.join(found, "row_id", "left").withColumn("touched", F.col("gone").isNotNull() | F.col("starts").isNotNull()), run_words)
    return (cut.select("doc_id", "text", "gone", "touched", split("text").alias("before"), split("cut").alias("after"))
            .select("doc_id", "text", "before", "after", F.when(F.col("touched"), gone).alias("gone"))
            .select("doc_id", F.when(touched, F.array_join(F.transform(left, lambda i: F.get("after", i)), "\n")).otherwise(F.col("text")).alias("text"),
                    F.size("before").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed")))
