"""Row addresses, shared folders and Arrow batch sizes for the corpus operators.

Documents may carry null or repeated ids, so operators that send a decision
back to a row address it by its place in storage (file and row number), which
the Parquet reader supplies without a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavelake.session import shared_dir

FILE, ROW = "_at_file", "_at_row"
BATCH_BYTES = 16 << 20
"""Text sent to a Python worker at once; a longer text travels alone."""


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the session's shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared folder and read back, so no later step recomputes it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def addressed(df: DataFrame) -> DataFrame:
    """df plus the storage place of each row (columns FILE and ROW).

    A DataFrame that isn't a plain read of files is stored first: rows that were
    exploded, joined or united would share a place.
    """
    if FILE in df.columns:
        return df
    df = df if _is_plain_read(df) else stored(df, "rows")
    return df.select("*", F.xxhash64("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def _is_plain_read(df: DataFrame) -> bool:
    """Whether df is one read of Parquet files with at most columns and rows taken out, alike each time."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias") and node.deterministic():
        node = node.children().head()
    return node.nodeName() == "LogicalRelation" and "parquet" in node.simpleString(100).lower()


def text_of(df: DataFrame, text: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(df[text], F.lit(""))


def bounded_batches(spark: SparkSession) -> None:
    """Bound the bytes of text that a Python worker holds at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of df with more columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
