"""Physical plans: native expressions only, pushed filters, pruned columns,
and join totals computed from aggregates."""

from __future__ import annotations

import contextlib
import io

import pytest

from test_reference_sql import CASES
from wavelake.plans import cross_survey, mh_analysis

READ_ONLY = [n for n in sorted(CASES) if not n.startswith(
    ("upsert", "load_", "model_", "decode_", "refresh", "college", "publish", "stream"))]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(CASES[name][0](spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_wave_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(mh_analysis.list_veterans_agency(spark, sf0001))
    assert "PushedFilters" in text
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "wave_year" in pushed and "publicagency" in pushed


def test_flagship_scans_only_needed_columns(spark, sf0001):
    text = plan_text(cross_survey.forprofit_by_state(spark, sf0001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "seniors" not in line and "s_2vc113" not in line


def test_flagship_join_sees_aggregates(spark, sf0001):
    text = plan_text(cross_survey.forprofit_by_state(spark, sf0001))
    assert "HashAggregate" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("query", [mh_analysis.children_in_texas, mh_analysis.texas_outpatient_by_type,
                                   cross_survey.sa_treatment_by_state])
def test_survey_is_scanned_once(spark, sf0001, query):
    assert plan_text(query(spark, sf0001)).count("ReadSchema") == 1


def test_rows_in_state_keep_every_row_of_a_key(spark):
    info = spark.createDataFrame([("a", "TX"), ("a", "FL"), ("b", "NY"), (None, "TX")], "CASEID string, LST string")
    got = mh_analysis.rows_in_state(info, "TX").collect()
    assert sorted(map(tuple, got)) == [("a", "FL"), ("a", "TX")]
