"""Data-quality operators: primary keys, orphans and code coverage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KEY_ROWS = 500_000
"""Rows whose keys a task compares, on average."""


def key_report(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct non-NULL keys and NULL keys, per ``by`` group.

    ``passed`` holds when every row has its own non-NULL key. The distinct
    count is exact. Keys are dealt to tasks by the number of rows before they
    are compared: packed files and shuffled bytes say little about how many
    keys they hold, and each takes its place in a task's memory.
    """
    k, none = F.col(key), F.lit(0).cast("bigint")
    rows = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), none.alias("distinct_keys"),
                               F.count(F.when(k.isNull(), 1)).alias("null_keys"))
    keys = df.where(k.isNotNull()).select(*by, key).repartition(df.count() // KEY_ROWS + 1, *by, key).distinct()
    distinct = keys.groupBy(*by).agg(none.alias("rows"), F.count(F.lit(1)).alias("distinct_keys"), none.alias("null_keys"))
    return rows.union(distinct).groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("rows", "distinct_keys", "null_keys")],
    ).withColumn("passed", (F.col("rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0))


def orphan_counts(tables: Mapping[str, DataFrame], key: str,
                  directions: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows whose ``key`` is NULL or found in no parent row, per direction.

    Rather than one anti-join per direction, every table's keys are unioned
    with a tag and counted per key in a single aggregate; a child key is an
    orphan for a parent whose count for that key is zero. One shuffle serves
    all directions. Output: child_table, parent_table, orphans.
    """
    names = list(tables)
    tagged = None
    for name in names:
        part = tables[name].select(F.col(key).alias("_key")).select(
            "_key", *[F.lit(1 if n == name else 0).alias(f"_in_{i}") for i, n in enumerate(names)])
        tagged = part if tagged is None else tagged.unionByName(part)
    per_key = tagged.groupBy("_key").agg(
        *[F.sum(f"_in_{i}").alias(f"_n_{i}") for i in range(len(names))])
    idx = {n: i for i, n in enumerate(names)}
    counts = []
    for child, parent in directions:
        c, p = idx[child], idx[parent]
        orphan = F.when(F.col("_key").isNull() | (F.col(f"_n_{p}") == 0), F.col(f"_n_{c}"))
        counts.append(F.coalesce(F.sum(orphan), F.lit(0)).cast("bigint").alias(f"_o_{c}_{p}"))
    totals = per_key.agg(*counts)
    rows = [F.struct(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"),
                     F.col(f"_o_{idx[child]}_{idx[parent]}").alias("orphans"))
            for child, parent in directions]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def unmatched_values(df: DataFrame, column: str, reference: DataFrame,
                     reference_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NULL or equals no non-NULL value of
    ``reference_column`` in ``reference``. The distinct reference values are a
    small aggregate, so the anti-join never shuffles the large side twice."""
    values = reference.select(F.col(reference_column).alias("_ref")).where(
        F.col("_ref").isNotNull()).distinct()
    return df.join(values, df[column] == values["_ref"], "left_anti")
