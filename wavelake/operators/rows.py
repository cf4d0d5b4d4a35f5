"""Row-selection operators: latest version per key, deduplication, unpivot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str,
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_by``.

    Implemented as ``max(struct(order_by, *values))`` per key, an ordinary
    aggregate: it is combined map-side, so a key with a huge number of
    versions never gathers in one task, and ties are broken by the values, so
    the result does not depend on input order or on how the input was split
    into batches. Output columns: ``keys`` then ``order_by`` and ``values`` in
    the given order.
    """
    keys, values = list(keys), [v for v in values if v != order_by]
    best = F.max(F.struct(F.col(order_by), *[F.col(v) for v in values])).alias("_latest")
    return df.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_latest.{order_by}").alias(order_by),
        *[F.col(f"_latest.{v}").alias(v) for v in values])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing a key are copies.

    Picks the greatest row per key, so the choice is deterministic even if
    the copies were to differ. Column order is kept.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in others])).alias("_row"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c)
                           for c in df.columns])


def unpivot_codes(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                  name_col: str = "column_name", value_col: str = "code") -> DataFrame:
    """One row per input row and listed column: (ids..., column name, value).

    NULL values are kept as rows. Names are emitted in lower case.
    """
    renamed = df.select(*ids, *[F.col(c).cast("bigint").alias(c.lower()) for c in columns])
    return renamed.unpivot(list(ids), [c.lower() for c in columns], name_col, value_col)
