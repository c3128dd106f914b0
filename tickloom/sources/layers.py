"""Stored layers: day/symbol partitioned Parquet with partition-exact replacement.

Writes use dynamic partition overwrite, so only the partitions present in the
written data are replaced and every other partition keeps its files; writing
the same data twice gives the same folder.  Rows are clustered by the
partition keys before writing so each task writes whole partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.functions.columns import utc_instant
from tickloom.schemas import CANDLE_LAYER


def write_partitioned(df: DataFrame, path: str, keys: list[str], sort_cols: list[str] | None = None,
                      compression: str = "zstd") -> None:
    """Replace exactly the partitions (by ``keys``) present in ``df`` under ``path``.

    Small partitions are written whole by one task, large ones are shared by several.
    """
    out = df.hint("rebalance", *keys)
    if sort_cols:
        out = out.sortWithinPartitions(*keys, *sort_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(*keys).parquet(path))


def write_bronze(clean: DataFrame, path: str) -> None:
    """Clean candles into ``path`` partitioned by dt then symbol; each symbol-day replaced whole."""
    cols = [f.name for f in CANDLE_LAYER.fields]
    write_partitioned(clean.select(*cols), path, ["dt", "symbol"], ["minute"])


def read_layer(spark: SparkSession, path: str, dates: list[_dt.date] | None = None,
               schema: T.StructType = CANDLE_LAYER) -> DataFrame:
    """Read a dt-partitioned layer with an explicit schema, pruned to ``dates``.

    ``symbol`` and ``dt`` come from the folder names.  A requested date with no
    folder contributes no rows; a layer that does not exist yet reads empty.
    """
    if not _exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if dates is not None:
        df = df.where(F.col("dt").isin(list(dates)))
    return df


def layer_cells(spark: SparkSession, path: str) -> DataFrame:
    """The (symbol, dt) partitions a layer holds; only its partition columns are read."""
    if not _exists(spark, path):
        return spark.createDataFrame([], "symbol string, dt date")
    return read_layer(spark, path).select("symbol", "dt").distinct()


def replace_days(df: DataFrame, path: str, loaded_at: _dt.datetime, date_col: str = "dt") -> bool:
    """Replace whole dates of a table with ``df`` stamped ``loaded_at``; empty input changes nothing.

    Partitioning by the date alone means a symbol that vanished from a reloaded
    date disappears too.  Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    stamped = df.withColumn("loaded_at", utc_instant(loaded_at))
    write_partitioned(stamped, path, [date_col])
    return True


def merge_incremental(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Delete-and-insert: target rows whose key occurs in the delta are replaced by all delta rows."""
    return target.join(delta.select(*keys).distinct(), keys, "left_anti").unionByName(delta)


def merge_into_table(spark: SparkSession, path: str, delta: DataFrame, keys: list[str], date_col: str,
                     staging_path: str) -> bool:
    """Merge ``delta`` into the date-partitioned table at ``path``, rewriting only the touched dates.

    The merged dates are staged to ``staging_path`` first, because the table
    cannot be overwritten while it is being read.
    """
    if delta.isEmpty():
        return False
    if not _exists(spark, path):
        write_partitioned(delta, path, [date_col])
        return True
    target = spark.read.parquet(path)
    # At most one row per date; known dates let the read skip the folders of all others.
    touched = [r[0] for r in delta.select(date_col).distinct().collect()]
    current = target.where(F.col(date_col).isin(touched))
    merged = merge_incremental(current, delta.select(*target.columns), keys)
    merged.write.mode("overwrite").parquet(staging_path)
    write_partitioned(spark.read.parquet(staging_path), path, [date_col])
    return True


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
