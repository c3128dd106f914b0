"""Jobs of this package: each reads whole tables under a folder and returns its full report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import exact, mixing, near, neighbours, packing, passages, personal_data, quality, scoring, suffixes
from tickloom.llm.tables import read


def _in_part(parts: int, part: int) -> Column:
    """Whether the document falls in one of ``parts`` parts by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def tokenizer_file() -> str:
    """The tokenizer of the packing job, in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85 % of their three-word shingles."""
    found = near.near_duplicates(read(spark, root, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of lines and passages of words that stand earlier."""
    return passages.without_repeats(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.packed(read(spark, root, "documents"), tokenizer_file())


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; one part in seven is held out of learning."""
    return scoring.document_scores(read(spark, root, "documents"), _in_part(7, 2))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold personal data."""
    return personal_data.personal_data(read(spark, root, "documents")).drop("row_id")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact.duplicate_groups(read(spark, root, "documents")).drop("row_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one part in four of the labels is held out of learning."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    network = quality.train(documents, read(spark, root, "labels").where(~_in_part(4, 2)))
    score = F.col("quality_score")
    return quality.quality_scores(documents, network).select(
        "doc_id", F.coalesce(_in_part(4, 2), F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= quality.THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much a mix with weights 1, 2, 3 takes of every document."""
    return mixing.mix_sources(read(spark, root, "documents")).drop("copies", "row_id")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    return suffixes.without_repeated_strings(read(spark, root, "documents"), as_digest=True)
