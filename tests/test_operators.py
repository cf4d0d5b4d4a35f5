"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import itertools
import random

from conftest import bag
from wavelake.operators import (
    key_report, latest_per_key, one_per_key, orphan_counts, pair_sample, pair_totals, quality,
    unmatched_values, unpivot_codes, with_group_size,
)


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def test_pair_totals_equals_brute_force_join(spark):
    rng = random.Random(7)
    keys = [1, 2, 3, None]
    left = [(rng.choice(keys), rng.choice(["a", "b", None]), rng.choice([0, 1, -2, None]))
            for _ in range(60)]
    right = [(rng.choice(keys + [4]), rng.choice([5, -1, None])) for _ in range(40)]
    ldf = spark.createDataFrame(left, "k long, g string, x long")
    rdf = spark.createDataFrame(right, "k long, y long")
    got = pair_totals(ldf, rdf, on=["k"], by=["g"], pair_count="n",
                      left_sums=[("sx", "x")], right_sums=[("sy", "y")])

    pairs = [(lg, lx, ry) for (lk, lg, lx), (rk, ry) in itertools.product(left, right)
             if lk is not None and lk == rk]
    want = []
    for g in sorted({p[0] for p in pairs}, key=repr):
        grp = [p for p in pairs if p[0] == g]
        want.append((g, len(grp), _sum(p[1] for p in grp), _sum(p[2] for p in grp)))
    assert bag(got.select("g", "n", "sx", "sy").collect()) == bag(want)


def test_pair_totals_all_null_sum_stays_null_and_unmatched_groups_absent(spark):
    ldf = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 3)],
                                "k long, g string, x long")
    rdf = spark.createDataFrame([(1,), (1,), (1,)], "k long")
    got = pair_totals(ldf, rdf, on=["k"], by=["g"], left_sums=[("sx", "x")]).collect()
    assert bag(got) == [("a", None)]


def test_pair_totals_join_inputs_are_aggregates(spark):
    ldf = spark.createDataFrame([(1, "a", 2)], "k long, g string, x long")
    rdf = spark.createDataFrame([(1,)], "k long")
    plan = pair_totals(ldf, rdf, on=["k"], by=["g"], left_sums=[("sx", "x")]) \
        ._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    below = plan[join_at:]
    assert below.count("Aggregate") >= 2


def test_with_group_size_drops_null_keys(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "k string, v long")
    got = with_group_size(df, "k", "n").select("v", "n").collect()
    assert bag(got) == [(1, 2), (2, 2), (3, 1)]


def test_pair_sample_laws(spark):
    for n_rows in (0, 1, 2, 3, 4, 15):
        rows = [(f"id{i:02d}", 7, i % 3) for i in range(n_rows)]
        df = spark.createDataFrame(rows, "CASEID string, K long, OUT long")
        got = [r.OUT for r in pair_sample(df, "K", "OUT", "CASEID", 12).collect()]
        assert len(got) == min(12, n_rows * n_rows)
        assert set(got) <= {r[2] for r in rows}
        # each left row is used at most n times: the sample is the first 12
        # pairs in (OUT, left id, right id) order
        pairs = sorted(((a[2], a[0], b[0]) for a in rows for b in rows))[:12]
        assert got == [p[0] for p in pairs]


def test_latest_per_key_ignores_batch_split_and_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 2]), rng.choice([10, 11, None]), rng.randint(0, 4),
             rng.choice(["a", "b", None])) for _ in range(50)]
    df = spark.createDataFrame(rows, "w int, id long, t int, v string")
    whole = latest_per_key(df, ["w", "id"], "t", ["v"])
    # applying in two batches, the second one first, gives the same table
    first, second = df.limit(20), df.subtract(df.limit(20))
    step = latest_per_key(second, ["w", "id"], "t", ["v"])
    again = latest_per_key(step.unionByName(first), ["w", "id"], "t", ["v"])
    assert bag(whole.collect()) == bag(again.collect())
    # idempotent
    twice = latest_per_key(whole.unionByName(df.select(*whole.columns)), ["w", "id"], "t", ["v"])
    assert bag(whole.collect()) == bag(twice.collect())
    # brute force: greatest (t, v) per key
    want = {}
    for w, i, t, v in rows:
        cur = want.get((w, i))
        cand = (t, v)
        if cur is None or (cand[0], cand[1] is not None, cand[1] or "") > \
                (cur[0], cur[1] is not None, cur[1] or ""):
            want[(w, i)] = cand
    assert bag(whole.collect()) == bag([(k[0], k[1], t, v) for k, (t, v) in want.items()])


def test_one_per_key_keeps_columns(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "a", 2), (2, None, 3)], "id long, s string, x long")
    got = one_per_key(df, "id")
    assert got.columns == ["id", "s", "x"]
    assert bag(got.collect()) == [(1, "a", 2), (2, None, 3)]


def test_orphan_counts_equals_anti_joins(spark):
    a = spark.createDataFrame([("k1",), ("k2",), (None,), ("k9",)], "CASEID string")
    b = spark.createDataFrame([("k1",), ("k3",)], "CASEID string")
    c = spark.createDataFrame([("k2",), ("k3",), ("k3",)], "CASEID string")
    tables = {"a": a, "b": b, "c": c}
    dirs = [("a", "b"), ("b", "a"), ("c", "b"), ("a", "c")]
    got = orphan_counts(tables, "CASEID", dirs).collect()
    want = [(x, y, tables[x].join(tables[y], "CASEID", "left_anti").count()) for x, y in dirs]
    assert bag(got) == bag(want)


def test_key_report_fails_on_planted_faults(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    r = key_report(df, "k").collect()[0]
    assert (r.rows, r.distinct_keys, r.null_keys, r.passed) == (4, 2, 1, False)
    ok = key_report(spark.createDataFrame([("a",), ("b",)], "k string"), "k").collect()[0]
    assert ok.passed


def test_unmatched_values_counts_null_and_absent(spark):
    df = spark.createDataFrame([("Yes",), ("No",), (None,), ("Maybe",)], "t string")
    ref = spark.createDataFrame([("Yes",), ("No",), (None,)], "r string")
    assert bag(unmatched_values(df, "t", ref, "r").collect()) == bag([(None,), ("Maybe",)])


def test_unpivot_codes_keeps_nulls(spark):
    df = spark.createDataFrame([(2014, 1, None), (2014, None, -2)], "wave_year int, A long, b long")
    got = unpivot_codes(df, ["wave_year"], ["A", "b"]).collect()
    assert bag(got) == bag([(2014, "a", 1), (2014, "b", None), (2014, "a", None), (2014, "b", -2)])


def test_key_report_deals_keys_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEY_ROWS", 10)
    df = spark.range(100).selectExpr("id % 2 AS g", "nullif(id div 4, 0) AS k")
    report = key_report(df, "k", by=["g"])
    assert sorted(map(tuple, report.collect())) == [(0, 50, 24, 2, False), (1, 50, 24, 2, False)]
    assert ", 11), REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()


def test_key_report_on_an_empty_table_passes(spark):
    r = key_report(spark.createDataFrame([], "k string"), "k").collect()[0]
    assert (r.rows, r.distinct_keys, r.null_keys, r.passed) == (0, 0, 0, True)
