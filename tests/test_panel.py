"""Filled answers, weights, histories and column drift on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import bag
from wavelake.operators.neighbours import fill_from_neighbours
from wavelake.plans import drift, panel
from wavelake.surveys import SA_ANSWERS


@pytest.mark.parametrize("block", [3, 1_000_000])
def test_values_come_from_the_nearest_row(spark, block):
    """The result doesn't depend on how a group is cut into blocks."""
    pick = random.Random(4).choice
    rows = [(pick(["a", None]), n, pick([None, None, 1, 0]), pick([None, 5])) for n in random.Random(5).sample(range(60), 40)]
    got = fill_from_neighbours(spark.createDataFrame(rows, "g string, n long, x int, y int"), ["g"], "n", ["x", "y"], block)

    def filled(row, at):
        near = [(0, row[1] - r[1], r[at]) if r[1] <= row[1] else (1, r[1] - row[1], r[at])
                for r in rows if r[0] == row[0] and r[at] is not None]
        return min(near)[2] if near else None

    assert bag(got.collect()) == bag((r[0], r[1], filled(r, 2), filled(r, 3)) for r in rows)


def test_weights_follow_the_latest_mix(spark):
    cells = {2016: ["TX", "TX", "TX", "CA", None, "OH"], 2018: ["TX", "CA", "CA", None, "NY"]}
    rows = [("SA", year, n, state, None) for year, states in cells.items() for n, state in enumerate(states)]
    facilities = spark.createDataFrame(rows, "survey string, wave_year int, source_id long, state string, ownership string")
    got = {(r.wave_year, r.source_id): r.weight for r in panel.wave_weights(facilities).collect()}
    assert [got[2018, n] for n in range(5)] == pytest.approx([1.0] * 5)
    assert [got[2016, n] for n in range(6)] == pytest.approx([5 / 12] * 3 + [2.5, 1.25, 0.0])


def test_history_takes_late_deliveries_in_order(spark):
    day = [dt.datetime(2020, 1, n) for n in range(1, 7)]
    loads = [(day[4], "TX", 0), (day[0], "TX", None), (day[1], "TX", None), (day[2], "TX", 1), (day[2], "TX", 0), (day[3], "TX", None)]
    rows = spark.createDataFrame([(2016, 7, state, *[answer] * len(SA_ANSWERS), at) for at, state, answer in loads], "wave_year int, casei_3 long, state string, "
                                 + ", ".join(f"{a} long" for a in SA_ANSWERS) + ", loaded_at timestamp")
    got = panel.answer_versions(rows).orderBy("version").select("version", "valid_from", "valid_to", "otp").collect()
    assert [tuple(r) for r in got] == [(1, day[0], day[2], None), (2, day[2], day[3], 1), (3, day[3], day[4], None), (4, day[4], None, 0)]


def test_swapped_columns_are_found(spark):
    stored = spark.createDataFrame([(2016, int(n < 90), int(n < 20), 0) for n in range(100)], "wave_year int, a long, b long, c long")
    delivered = spark.createDataFrame([("sa/2016/x.csv", int(n < 200), int(n < 900), None) for n in range(1000)]
                                      + [("sa/2014/y.csv", 1, 1, 1)], "file_name string, a long, b long, c long")
    got = drift.answer_drift(delivered, stored, ("a", "b", "c"))
    assert bag(got.collect()) == bag([
        ("sa/2016/x.csv", "a", 1000, 100, 0.7, "b"), ("sa/2016/x.csv", "b", 1000, 100, 0.7, "a"), ("sa/2016/x.csv", "c", 1000, 100, 1.0, None),
        *[("sa/2014/y.csv", name, 1, 0, None, None) for name in "abc"]])


def test_trends_weight_whole_cells(spark):
    """Weighted shares equal those summed over facilities, and only cells are joined."""
    pick = random.Random(7).choice
    rows = [("SA", year, n, pick(["TX", "CA", None]), pick(["a", None]), *pick([(["otp"], []), ([], ["otp"]), ([], [])]))
            for year in (2016, 2018) for n in range(40)]
    facilities = spark.createDataFrame(rows, "survey string, wave_year int, source_id long, state string, ownership string, "
                                             "services_offered array<string>, services_unanswered array<string>")
    weight = {(r.wave_year, r.source_id): r.weight for r in panel.wave_weights(facilities).collect()}
    got = {r.wave_year: r for r in panel.service_trends(facilities).where("service = 'otp'").collect()}
    for year in (2016, 2018):
        answering = [r for r in rows if r[1] == year and not r[6]]
        offering = [r for r in answering if r[5]]
        assert got[year].share == pytest.approx(len(offering) / len(answering))
        total = [sum(weight[r[1], r[2]] for r in part) for part in (offering, answering)]
        assert got[year].weighted_share == pytest.approx(total[0] / total[1])
    plan = panel.service_trends(facilities)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in line and "source_id" in line for line in plan.splitlines())
