"""Filling missing values from the nearest row of the same group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000


def fill_from_neighbours(df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str],
                         block: int = BLOCK) -> DataFrame:
    """df with the NULLs of ``columns`` taken from the nearest row below, else above, that has a value.

    Rows are neighbours within ``group`` (NULL is a value of its own), by the
    integer column ``order``. Only values that were there before are passed on.
    A group is cut into blocks of ``block`` order numbers, which are sorted apart;
    what a block takes from others comes from one summary row for each of them, so
    a group that holds a third of all rows is still spread over many tasks.
    """
    keys = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in group]
    rows = df.withColumns({"_group": F.to_json(F.array(*keys)), "_block": F.floor(F.col(order) / block)})
    known = [F.when(F.col(c).isNotNull(), F.col(order)) for c in columns]
    blocks = rows.groupBy("_group", "_block").agg(
        *[F.max_by(c, place).alias(f"_last_{c}") for c, place in zip(columns, known)],
        *[F.min_by(c, place).alias(f"_first_{c}") for c, place in zip(columns, known)])

    def nearest(by: Window, names: Sequence[str]) -> list:
        earlier = by.rowsBetween(Window.unboundedPreceding, -1)
        return [F.last(name, ignorenulls=True).over(earlier) for name in names]

    across = Window.partitionBy("_group")
    below = nearest(across.orderBy("_block"), [f"_last_{c}" for c in columns])
    above = nearest(across.orderBy(F.desc("_block")), [f"_first_{c}" for c in columns])
    blocks = blocks.select("_group", "_block", *[value.alias(f"_below_{c}") for c, value in zip(columns, below)],
                           *[value.alias(f"_above_{c}") for c, value in zip(columns, above)])
    within = Window.partitionBy("_group", "_block")
    near = {f"_near_{c}": value for c, value in zip(columns, nearest(within.orderBy(order), columns))}
    next_up = {f"_next_{c}": value for c, value in zip(columns, nearest(within.orderBy(F.desc(order)), columns))}
    filled = rows.withColumns(near | next_up).join(blocks, ["_group", "_block"])
    return filled.select(*[F.coalesce(c, f"_near_{c}", f"_below_{c}", f"_next_{c}", f"_above_{c}").alias(c) if c in columns else c
                           for c in df.columns])
