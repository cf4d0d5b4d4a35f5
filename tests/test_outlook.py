"""Forecasts, leading territories and facility groups: against SQL and plain Python, on regular and odd tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same_rows, bag, duck
from wavelake.plans import facility_groups, outlook
from wavelake.plans.facilities import NAMESPACE
from wavelake.plans.panel import SERVICES
from wavelake.plans.series import BUILD_DAILY_SERIES_SQL
from wavelake.sources.warehouse import Warehouse

CASES = {
    "forecast_daily_cases": (outlook.forecast_daily_cases, outlook.FORECAST_DAILY_CASES_SQL),
    "territories_ahead_of_states": (outlook.territories_ahead_of_states, outlook.TERRITORIES_AHEAD_OF_STATES_SQL),
}
START = dt.date(2021, 3, 1)  # a Monday


def days(*series) -> list[tuple]:
    return [(level, code, START + dt.timedelta(n + first), cases)
            for level, code, first, counts in series for n, cases in enumerate(counts)]


def frame(spark, *series):
    return spark.createDataFrame(days(*series), "level string, code string, date date, confirmed_cases long")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query, sql = CASES[name]
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_beats_the_last_weeks_mean(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    naive = {}
    for level, code, counts in duck(data_dir).sql(
            f"SELECT level, code, list(coalesce(confirmed_cases, 0) ORDER BY date) FROM ({BUILD_DAILY_SERIES_SQL}) GROUP BY ALL").fetchall():
        naive[level, code] = np.mean(counts[:-14][-7:])
    tested = outlook.forecast_daily_cases(spark, data_dir).where("tested and confirmed_cases is not null").collect()
    for level in ("territory", "state"):
        rows = [r for r in tested if r.level == level]
        assert sum(abs(r.forecast - r.confirmed_cases) for r in rows) <= 0.9 * sum(
            abs(naive[level, r.code] - r.confirmed_cases) for r in rows) + 0.5 * len(rows)


def test_short_and_empty_series_are_forecast(spark):
    series = frame(spark, ("state", "one day", 0, [5]), ("state", "no counts", 0, [None] * 20), ("state", "three days", 0, [4, None, -9]),
                   ("territory", "steady", 0, [10] * 60))
    rows = outlook.forecasts(series).collect()
    found = {code: sorted((r.date - START).days for r in rows if r.code == code and r.tested) for code in {r.code for r in rows}}
    assert found == {"one day": [], "no counts": list(range(6, 20)), "three days": [1, 2], "steady": list(range(46, 60))}
    assert all(sum(r.code == code and not r.tested for r in rows) == 14 for code in found)
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    assert {r.forecast for r in rows if r.code == "steady"} == {10.0}
    assert {(r.date - START).days: r.confirmed_cases for r in rows if r.code == "three days" and r.tested} == {1: None, 2: -9}
    assert outlook.forecasts(series.limit(0)).count() == 0


def test_a_tested_day_sees_no_later_count(spark):
    known = [int(50 + 3 * n) for n in range(40)]
    plain, changed = (frame(spark, ("state", "x", 0, known + tail)) for tail in ([7] * 14, [9000] * 14))
    first, second = ({r.date: r.forecast for r in outlook.forecasts(f).where("tested").collect()} for f in (plain, changed))
    assert first == second


def test_a_delayed_copy_leads(spark):
    wave = [0] * 21 + [n * n for n in range(35)] + [35 * 35 - 30 * n for n in range(35)]
    series = frame(spark, ("state", "S", 21, wave), ("territory", "ahead", 0, wave), ("territory", "flat", 0, [3] * 112),
                   ("territory", "past", -400, [5, 1, 2]), ("territory", "also ahead", 0, wave), ("state", "quiet", 0, [0] * 30))
    got = outlook.leading_territories(series).orderBy("rank").collect()
    assert [tuple(r)[:4] for r in got[:2]] == [("S", 1, "ahead", 3), ("S", 2, "also ahead", 3)]
    assert {r.state for r in got} == {"S"} and "past" not in {r.geo_id for r in got}


def distances(rows) -> tuple[list, np.ndarray, np.ndarray]:
    """Each facility's group, its squared distances to all groups' mean profiles, and to the mean of all."""
    points = np.array([[s in r.services_offered for s in SERVICES["SA"]] for r in rows], float)
    own = np.array([r.facility_group for r in rows])
    centres = np.array([points[own == g].mean(0) for g in range(1, own.max() + 1)])
    return own, ((points[:, None] - centres) ** 2).sum(2), ((points - points.mean(0)) ** 2).sum(1)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_facilities_stand_by_their_own_centre(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    first = bag(facility_groups.group_sa_facilities(spark, data_dir).collect())
    wh = Warehouse.for_input(spark, data_dir)
    rows = wh.table(NAMESPACE, "sa_groups").collect()
    own, to_centres, to_mean = distances(rows)
    sizes = np.bincount(own)[1:]
    assert len(sizes) == facility_groups.GROUPS and sizes.min() > 0 and list(sizes) == sorted(sizes, reverse=True)
    mine = to_centres[np.arange(len(own)), own - 1]
    assert (mine <= to_centres.min(1) + 1e-9).mean() >= 0.99
    assert mine.sum() <= 0.9 * to_mean.sum()
    assert len({(tuple(r.services_offered), r.facility_group) for r in rows}) == len({tuple(r.services_offered) for r in rows})
    trends = wh.table(NAMESPACE, "sa_group_trends").collect()
    assert sum(r.facilities for r in trends) == len(rows)
    assert sum(r.share_of_wave for r in trends) == pytest.approx(len({r.wave_year for r in rows}))
    assert bag(facility_groups.group_sa_facilities(spark, data_dir).collect()) == first


def test_few_profiles_are_groups_of_their_own(spark):
    rows = spark.createDataFrame([(["a"],)] * 2 + [([],)] * 3 + [(["a", "b"],)], "services_offered array<string>")
    got = facility_groups.profile_groups(rows, ["a", "b"]).collect()
    assert bag(got) == bag([((), 1), (("a",), 2), (("a", "b"), 3)])
    assert facility_groups.profile_groups(rows.limit(0), ["a", "b"]).count() == 0


def test_profiles_are_shuffled_before_they_are_ordered(spark):
    """Without a shuffle, one task would also do the counting of all others."""
    profiles = spark.createDataFrame([(["a"] * n, 1) for n in range(9)], "services_offered array<string>, facilities long")
    plan = facility_groups._clustered(profiles, ["a", "b"], 2)._jdf.queryExecution().analyzed().toString()
    assert "Repartition 1, true" in plan
