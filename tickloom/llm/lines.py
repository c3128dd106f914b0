"""Repeated runs of lines, found by winnowing over line hashes, in DataFrame functions only.

A run counts when it has a given number of lines or of words.  The smallest line
hash within such a run is its fingerprint: equal runs always have the same one,
so only the surroundings of fingerprints that stand in several places are
compared.  Equal runs around them are joined with their first place, neighbouring
and overlapping ones extend a match both ways, and later copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import keep, with_row_number

RUN_LINES = 3
RUN_WORDS = 50


def _shortest_run(at: Column, step: int, run_lines: int, run_words: int) -> Column:
    """(first, length) of the shortest run that counts from the line ``at`` on, forwards or backwards.

    A run that would leave the text has a null length.
    """
    words, length = F.lit(0), F.lit(None).cast("int")
    sizes = []
    for k in range(run_lines):
        words = words + F.get("units", at + step * k)["words"]
        sizes.append(words)
    for k in reversed(range(run_lines)):
        counts = sizes[k].isNotNull() if k == run_lines - 1 else sizes[k] >= run_words
        length = F.when(counts, k + 1).otherwise(length)
    return F.struct((at if step > 0 else at - length + 1).alias("first"), length.alias("length"))


def line_runs(rows: DataFrame, run_lines: int, run_words: int) -> DataFrame:
    """(row_id, doc_id, text) to every shortest run that counts: its place, last line (blank ones after it
    included), hash and fingerprint."""
    bare = F.transform(F.split("text", "\n", -1), lambda x: F.trim(x, F.lit(" \t\r")))
    words = lambda x: F.length(x) - F.length(F.translate(x, " ", "")) + 1
    units = F.filter(F.transform("bare", lambda x, i: F.when(x != "", F.struct(
        i.alias("at"), F.xxhash64(x).alias("hash"), words(x).alias("words")))), lambda u: u.isNotNull())
    runs = F.array_distinct(F.concat(F.transform("units", lambda u, i: _shortest_run(i, 1, run_lines, run_words)),
                                     F.transform("units", lambda u, i: _shortest_run(i, -1, run_lines, run_words))))
    found = (rows.select("row_id", "doc_id", bare.alias("bare")).select("row_id", "doc_id", F.size("bare").alias("n_lines"), units.alias("units"))
             .select("row_id", "doc_id", "units", "n_lines", F.explode(F.filter(runs, lambda r: r["length"].isNotNull())).alias("run")))
    part = F.slice("units", F.col("run.first") + 1, F.col("run.length"))
    following = F.get("units", F.col("run.first") + F.col("run.length"))["at"]
    return found.select("row_id", "doc_id", part.alias("part"), (F.coalesce(following, "n_lines") - 1).alias("last")).select(
        F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id", F.col("part")[0]["at"].alias("line")).alias("place"),
        "last", F.xxhash64(F.col("part.hash")).alias("run"),
        F.array_min(F.transform("part", lambda u: F.struct(u["hash"], u["at"]))).alias("mark")).select(
        "place", "last", "run", F.col("mark.hash").alias("mark"), F.col("mark.at").alias("mark_at"))


def repeated_lines(rows: DataFrame, run_lines: int, run_words: int) -> DataFrame:
    """(row_id, doc_id, text) to row_id and ``gone``: the numbers of all lines in runs that stand earlier."""
    runs = keep(line_runs(rows, run_lines, run_words), "line-runs")
    at = F.struct("place.row_id", "mark_at")
    shared = runs.groupBy("mark").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last")
    near = runs.join(shared.select("mark"), "mark", "left_semi")
    first = near.groupBy("mark", "run").agg(F.min("place").alias("first"), F.max("place").alias("final")).where("first < final")
    later = near.join(first.select("mark", "run", "first"), ["mark", "run"]).where("place > first")
    return later.groupBy("place.row_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("place.line", "last")))).alias("gone"))


def without_repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Every row (doc_id, text) with its text less the lines of repeated runs that stand earlier.

    A line goes when it lies in a run of at least ``run_lines`` lines or
    ``run_words`` words that occurs earlier, by doc_id (null last) and place.
    White space around lines and blank lines do not matter when runs are
    compared; blank lines that follow a deleted line go with it.  The first place of
    every line stays, so no line vanishes from the corpus.  Of repeated rows the
    first stays whole.  Null texts count as empty; an empty table gives no rows.

    Returns doc_id, text, n_lines and n_removed.
    """
    rows = keep(with_row_number(documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))), "texts")
    gone = repeated_lines(rows, run_lines, run_words)
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    return rows.join(gone, "row_id", "left").select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")).alias("text"),
        F.size(lines).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
