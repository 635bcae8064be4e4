"""Readers and writers for the fleet's tables and files.

History files arrive as CSV with a header; every column is read as text so
that dirty cells survive until the cleaning step decides what they mean.
Topics arrive as Kafka message envelopes, either from a broker or from
Parquet files holding the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_health import schema as S
from fleet_health.sources.state import VersionedTable
from fleet_health.sources.storage import path_exists


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_history_csv(
    spark: SparkSession,
    path: str | list[str],
    with_source: bool = True,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read history CSV files: header row, no type inference, every column text.

    The unnamed first column becomes ``_c0``.  ``source`` names the file each
    row came from, so several files can be read and segmented at once; files
    that already carry a ``source`` column keep it.  An explicit ``schema``
    (all text, see ``schema.history_schema``) skips reading the header for
    names and fixes the column order.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if with_source and S.SOURCE not in df.columns:
        df = df.withColumn(S.SOURCE, F.col("_metadata.file_path"))
        df = df.select(S.SOURCE, *[c for c in df.columns if c != S.SOURCE])
    return df


def stage_parquet(df: DataFrame, path: str) -> int:
    """Stage a copy as Parquet at ``path``, replacing any earlier staged copy for readers.

    The copy is written as a new version under ``path``; ``read_history``
    reads the newest one, so earlier copies are replaced without deleting
    anything.  Returns the version number.
    """
    return VersionedTable(df.sparkSession, path).write(df)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged history (newest staged version) or any Parquet table back."""
    table = VersionedTable(spark, path)
    if table.latest() is not None:
        return table.read()
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export a table as CSV with a header into a new folder.

    Fails when ``path`` already exists, so an earlier export is never
    replaced.  Text is written exactly, surrounding spaces included; null
    cells are left empty and empty text is a pair of quotes.  ``single_file`` funnels the rows through one task
    and is only for small tables that a person will open.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"export target already exists: {path}")
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a CSV export back with the column types of the table it came from.

    Empty text is told from null by its quotes.  Text may hold line breaks, so
    each file of the export is read as a whole.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\u0001null")  # what the reader puts in place of a cell without quotes
        .schema(like.schema)
        .csv(path)
    )
