"""Totals over equi-join pairs without building the pairs.

Joining two tables on a code with a handful of values makes a quadratic
number of rows on each hot code. Sums and counts over those pairs only need
per-key row counts and sums from each side (eager aggregation, Yan and Larson,
VLDB 1995):

* ``count(*)`` over pairs  = sum(n_left * n_right)
* ``sum(left.x)`` over pairs = sum(s_left(x) * n_right)
* ``sum(right.y)`` over pairs = sum(s_right(y) * n_left)

Both sides are aggregated before the join (map-side partial aggregation, so a
hot key costs nothing extra), the join then sees one row per key and group,
and work stays linear in the input. NULL join keys still find no partner,
unmatched groups stay absent, and a sum over only NULLs stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_totals(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    *,
    pair_count: str | None = None,
    left_sums: Sequence[tuple[str, Column | str]] = (),
    right_sums: Sequence[tuple[str, Column | str]] = (),
) -> DataFrame:
    """Per ``by`` group of the left side, totals over all pairs joined on ``on``.

    ``pair_count`` names a column with the number of pairs; ``left_sums`` and
    ``right_sums`` are (output name, column) pairs summed over the pairs.
    ``by`` columns come from the left side.
    """
    on, by = list(on), list(by)
    left_aggs = [F.count(F.lit(1)).alias("_pairs_nl")]
    left_aggs += [F.sum(_c(c)).alias(f"_pairs_sl{i}") for i, (_, c) in enumerate(left_sums)]
    right_aggs = [F.count(F.lit(1)).alias("_pairs_nr")]
    right_aggs += [F.sum(_c(c)).alias(f"_pairs_sr{i}") for i, (_, c) in enumerate(right_sums)]

    lagg = left.groupBy(*on, *[b for b in by if b not in on]).agg(*left_aggs)
    ragg = right.groupBy(*on).agg(*right_aggs)
    joined = lagg.join(ragg, on=on, how="inner")

    out = []
    if pair_count:
        out.append(F.sum(F.col("_pairs_nl") * F.col("_pairs_nr")).alias(pair_count))
    out += [F.sum(F.col(f"_pairs_sl{i}") * F.col("_pairs_nr")).alias(name)
            for i, (name, _) in enumerate(left_sums)]
    out += [F.sum(F.col(f"_pairs_sr{i}") * F.col("_pairs_nl")).alias(name)
            for i, (name, _) in enumerate(right_sums)]
    return joined.groupBy(*by).agg(*out)


def with_group_size(df: DataFrame, key: str, alias: str = "_group_rows",
                    bounded_keys: bool = False) -> DataFrame:
    """Each row with the number of rows sharing its ``key`` (NULL keys dropped).

    The sizes are an aggregate joined back on the key, so a key holding a
    large share of the rows is counted map-side instead of being gathered in
    one window partition. With ``bounded_keys`` the caller vouches that the
    key takes a handful of values (a recoded label, say): the sizes are then
    broadcast, so the large side is never shuffled onto a few hot partitions.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return df.join(F.broadcast(sizes) if bounded_keys else sizes, on=key, how="inner")


def pair_sample(
    rows: DataFrame,
    key: str,
    output: str,
    tiebreak: str,
    n: int = 12,
) -> DataFrame:
    """``n`` pairs of a self-join on ``key``; returns the left row's ``output``.

    A self-join of m rows sharing one key value has m*m pairs. Any ``n`` pairs
    can be built from the first ``n`` rows of each side, so each side is cut
    to ``n`` rows (a distributed top-k) before the join; the join then sees at
    most n*n rows. The pairs taken are the first ``n`` in the order (left
    output, left tiebreak, right tiebreak), which makes the sample repeatable.
    ``rows`` must already be filtered to non-NULL keys.
    """
    left = rows.select(key, output, F.col(tiebreak).alias("_l_tie")) \
        .orderBy(F.col(output).asc_nulls_first(), F.col("_l_tie").asc_nulls_first()).limit(n)
    right = rows.select(F.col(key).alias("_r_key"), F.col(tiebreak).alias("_r_tie")) \
        .orderBy(F.col("_r_tie").asc_nulls_first()).limit(n)
    pairs = left.join(right, left[key] == right["_r_key"], "inner")
    return pairs.orderBy(F.col(output).asc_nulls_first(), F.col("_l_tie").asc_nulls_first(),
                         F.col("_r_tie").asc_nulls_first()).limit(n).select(output)
