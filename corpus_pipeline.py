"""From raw documents to packed training sequences.

Five stages, each over all rows that the one before kept: drop documents of low
quality, drop exact copies, keep one document of each group of near copies, mix
the sources to their target weights, and pack the result into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import exact, mixing, near, packing, quality
from tickloom.llm.jobs import tokenizer_file
from tickloom.llm.tables import hint_few, keep, numbered_in_files, read, share_code


def _free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as make it differ from every column of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while any(c.startswith(name) for c in taken):
        name = "_" + name
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells repeated rows apart, and its name."""
    share_code(spark)
    row = _free_name(docs, "row_number")
    return numbered_in_files(docs, row), row


def _without(rows: DataFrame, row: str, judged: DataFrame) -> DataFrame:
    """``rows`` without those that ``judged`` (the row column and ``kept``) drops; decisions travel, not texts."""
    dropped = keep(judged.where("not kept").select(row), "dropped-rows")
    return rows.join(hint_few(dropped), row, "left_anti").drop(row)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, finds good.

    Null texts are judged as empty ones, repeated rows alike; an empty table stays empty.
    """
    network = quality.train(docs, read(spark, sf_dir, "labels"))
    score = _free_name(docs, "quality_score")
    return quality.quality_scores(docs, network, score_column=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space; null counts as empty, repeated rows as copies."""
    rows, row = _numbered(spark, docs)
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")).alias("doc_id"), "text")
    return _without(rows, row, exact.duplicate_groups(named).select(F.col("doc_id.row").alias(row), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles; texts without words all stay."""
    rows, row = _numbered(spark, docs)
    return _without(rows, row, near.near_duplicates(rows, row, numbered=True).select(F.col("doc_id").alias(row), "kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; null is a source of its own, texts without words go."""
    rows, row = _numbered(spark, docs)
    times = _free_name(docs, "times_taken")
    mixed = mixing.mix_sources(rows, row).select(F.col("doc_id").alias(row), F.col("copies").alias(times))
    changed = keep(mixed.where(F.col(times) != 1), "changed-rows")
    often = F.sequence(F.lit(1), F.coalesce(times, F.lit(1)))
    again = rows.join(hint_few(changed), row, "left").where(F.coalesce(times, F.lit(1)) > 0)
    return again.withColumn(times, F.explode(often)).drop(row, times)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    share_code(spark)
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; every result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
