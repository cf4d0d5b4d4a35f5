"""College and facility queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from wavelake.plans import college, facilities
from wavelake.sources.warehouse import Warehouse

CASES = {
    "class_enrolment": (college.class_enrolment, college.CLASS_ENROLMENT_SQL),
    "admissions_yield": (college.admissions_yield, college.ADMISSIONS_YIELD_SQL),
    "refresh_college": (college.refresh_college, college.REFRESH_COLLEGE_SQL),
    "build_facility_panel": (facilities.build_facility_panel, facilities.BUILD_FACILITY_PANEL_SQL),
    "services_offered_together": (facilities.services_offered_together, facilities.SERVICES_OFFERED_TOGETHER_SQL),
    "facilities_and_cases_by_state": (facilities.facilities_and_cases_by_state,
                                      facilities.FACILITIES_AND_CASES_BY_STATE_SQL),
}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query, sql = CASES[name]
    assert_same_rows(query(spark, data_dir), duck(data_dir), sql)


def test_broken_links_are_listed(spark, odd):
    report = {r.table_name: r.broken_links for r in college.refresh_college(spark, odd).collect()}
    listed = Warehouse.for_input(spark, odd).table(college.NAMESPACE, "broken_links")
    assert listed.count() == sum(report.values())
