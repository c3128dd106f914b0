"""Incremental fact maintenance: high-water mark selection and delete-and-insert merges.

Each raw load replaces whole dates of the raw table; the fact then takes the
raw rows loaded after its own greatest ``loaded_at`` (all rows when empty),
builds them as in ``build_fact`` and merges them on the fact key, rewriting
only the touched dates.  After any number of loads the fact equals a full
rebuild except for ``loaded_at``, which records the last load of each row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators import marts
from tickloom.sources import layers
from tickloom.sources.layers import _exists

FACT_KEY = ["symbol", "date_key", "minute_key"]


def rows_after_mark(raw: DataFrame, fact: DataFrame | None) -> DataFrame:
    """Raw rows with loaded_at strictly above the fact's greatest loaded_at; all rows when the fact is empty."""
    if fact is None:
        return raw
    mark = fact.agg(F.max("loaded_at")).scalar()
    return raw.where(mark.isNull() | (F.col("loaded_at") > mark))


def grow_fact(w, batches: list[tuple[DataFrame, _dt.datetime]]) -> DataFrame:
    """Apply raw loads in order, growing the fact after each; returns the final fact table."""
    raw_path = f"{w.workspace}/raw/klines_1m"
    fact_path = f"{w.workspace}/marts/fact_ohlcv_1m"
    dim = w.materialize(w.dim_symbol, "dim_symbol")
    for i, (rows, loaded_at) in enumerate(batches):
        layers.replace_days(rows, raw_path, loaded_at)
        raw = w.spark.read.parquet(raw_path)
        fact = w.spark.read.parquet(fact_path) if _exists(w.spark, fact_path) else None
        # A load is often a single date in one file; its rows are built on all cores.
        delta_raw = rows_after_mark(raw, fact).repartition(w.spark.sparkContext.defaultParallelism, "symbol", "minute")
        delta = w.materialize(marts.build_fact(delta_raw, dim), f"fact_delta_{i}")
        layers.merge_into_table(w.spark, fact_path, delta, FACT_KEY, "date_key", f"{w.workspace}/staging/fact_{i}")
    return w.spark.read.parquet(fact_path)
