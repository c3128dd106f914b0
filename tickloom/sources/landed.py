"""Read the landed input tables of a warehouse root with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table (``trade_messages``, ``candle_pages``, ...) under ``root``."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    JSON decoding is CPU-bound; a table stored in a few large row groups would
    otherwise be parsed by a few tasks.  Scans that already have enough splits
    (any large table) are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
