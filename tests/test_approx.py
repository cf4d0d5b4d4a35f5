"""Approximate queries checked against exact answers computed in DuckDB."""

from __future__ import annotations

import pytest

from conftest import duck
from wavelake.plans import daily, profiles


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_facilities_within_five_percent(spark, request, data):
    path = request.getfixturevalue(data)
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(path).sql("""
        SELECT 'MH', wave_year, lst, COUNT(DISTINCT caseid) FROM mh_responses GROUP BY 1, 2, 3
        UNION ALL
        SELECT 'SA', wave_year, state, COUNT(DISTINCT casei_3) FROM sa_responses GROUP BY 1, 2, 3
    """).fetchall()}
    got = {(r.survey, r.wave_year, r.state): r.facilities
           for r in profiles.approx_distinct_facilities(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_death_quantiles_within_rank_bounds(spark, request, data):
    path = request.getfixturevalue(data)
    values: dict[str, list[int]] = {}
    for geo, deaths in duck(path).sql(
            "SELECT geo_id, deaths FROM (SELECT DISTINCT * FROM country_daily) "
            "WHERE deaths IS NOT NULL").fetchall():
        values.setdefault(geo, []).append(deaths)
    got = {r.geo_id: (r.median_deaths, r.p90_deaths)
           for r in daily.approx_daily_deaths_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for geo, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[geo]):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (geo, q, v)
