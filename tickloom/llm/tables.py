"""Tables that the operators of this package read, number and keep."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import session

BATCH_ROWS = 2000

# More rows than one Parquet file holds; leaves room for 2**30 files.
FILE_ROWS = 1 << 33

_shared: set[str] = set()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``."""
    share_code(spark)
    # Texts are long: a Python worker holds a batch several times over.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return session.prepare(spark).read.parquet(f"{root}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Cuts the lineage, fixes values that a repeated task could compute
    differently (row numbers), and lets a lost executor cost a read only.
    """
    path = session.new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_number(df: DataFrame, column: str = "row_id") -> DataFrame:
    """``df`` with a unique long for each row; ``keep`` the result before using it twice."""
    return df.withColumn(column, F.monotonically_increasing_id())


def numbered_in_files(table: DataFrame, column: str) -> DataFrame:
    """A table read straight from Parquet files with a unique long for each row, the same on every read.

    The number is the file's place among all files and the row's place in the
    file, so no copy is written.  A table without files is written once.
    """
    if not table.inputFiles():
        return keep(with_row_number(table, column), "numbered")
    file = F.col("_metadata.file_path")
    # One row per input file, a list that planning the read needs in any case.
    files = table.select(file.alias(f"{column}_file")).distinct().withColumn(
        f"{column}_first", (F.row_number().over(Window.orderBy(f"{column}_file")).cast("long") - 1) * FILE_ROWS)
    placed = table.select("*", file.alias(f"{column}_file"), F.col("_metadata.row_index").alias(column))
    return placed.join(F.broadcast(files), f"{column}_file").withColumn(column, F.col(f"{column}_first") + F.col(column)).drop(
        f"{column}_file", f"{column}_first")


def hint_few(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A narrow, written table to broadcast if its counted rows are at most ``most``; beyond, the join shuffles."""
    return F.broadcast(rows) if rows.count() <= most else rows


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that they need no installation of it."""
    context = spark.sparkContext
    if context.applicationId in _shared:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="tickloom-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared.add(context.applicationId)
