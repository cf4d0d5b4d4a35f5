"""Hot keys: one key holding a third of the rows must be combined map-side
before any shuffle, and results must stay exact."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from conftest import bag
from wavelake.operators import latest_per_key, one_per_key, pair_totals, with_group_size


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _partial_below_every_exchange(df) -> bool:
    """Every shuffle in the plan sits on top of a partial aggregate."""
    lines = _plan(df).splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 4])
            if "partial_" not in below and "Aggregate" not in below:
                return False
    return True


def _skewed(spark, rows: int = 3000):
    # one key holds a third of the rows; made up for the test
    data = [(0 if i % 3 == 0 else i, i % 7, i) for i in range(rows)]
    return spark.createDataFrame(data, "k long, g long, v long")


def test_pair_totals_combines_the_hot_key(spark):
    df = _skewed(spark)
    totals = pair_totals(df, df.select("k"), on=["k"], by=["g"], left_sums=[("s", "v")])
    assert _partial_below_every_exchange(totals)
    hot = df.where(F.col("k") == 0)
    n_hot = hot.count()
    want = {}
    for r in df.collect():
        partners = n_hot if r.k == 0 else 1
        want[r.g] = want.get(r.g, 0) + r.v * partners
    assert dict(totals.collect()) == want


def test_latest_and_one_per_key_combine_copies(spark):
    df = _skewed(spark).withColumn("t", F.col("v") % 11)
    latest = latest_per_key(df, ["k"], "t", ["g", "v"])
    assert "partial_max" in _plan(latest)
    assert latest.where(F.col("k") == 0).count() == 1
    copies = df.where(F.col("k") == 0).select("k", "g")
    assert one_per_key(copies, "k").count() == 1


def test_group_sizes_of_a_hot_label_are_broadcast(spark):
    df = _skewed(spark).withColumn("label", F.when(F.col("k") == 0, "Yes").otherwise("No"))
    sized = with_group_size(df, "label", "n", bounded_keys=True)
    assert "BroadcastHashJoin" in _plan(sized) or "BroadcastExchange" in _plan(sized)
    assert bag(sized.groupBy("label", "n").count().collect()) == [("No", 2000, 2000),
                                                                 ("Yes", 1000, 1000)]
