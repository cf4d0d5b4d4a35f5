"""Readers of the delivered Parquet tables.

Every table is read lazily, so Catalyst prunes unread columns and pushes
filters into the Parquet scan. Position columns come from the file source's
hidden ``_metadata`` column and cost no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def input_version(df: DataFrame) -> str:
    """A digest of the files behind a plain read: it changes with any path, size or time."""
    meta = [f"_metadata.{part}" for part in ("file_path", "file_size", "file_modification_time")]
    files = df.select(*meta).distinct()
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def with_position(df: DataFrame) -> DataFrame:
    """A plain read of files plus the file and row number each row came from."""
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.row_index").alias(SOURCE_ROW))


def read_with_position(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table plus the file and row number each row came from."""
    return with_position(read_table(spark, data_dir, name))
