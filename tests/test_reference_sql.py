"""Each query against its reference SQL in DuckDB, on regular and odd tables.

The reference SQL is written as the plain joins and subqueries, so it checks
the pre-aggregated Spark plans independently.
"""

from __future__ import annotations

from functools import partial

import pytest

from conftest import assert_same_rows, duck
from wavelake.plans import checks, cross_survey, daily, deliveries, drift, entities, jobs, loading
from wavelake.plans import mh_analysis, panel, profiles, series, upserts, views
from wavelake.streaming import daily_reports, sa_ingest

TERRITORY = "Halixros Kaka"  # an invented name in the test tables
CASES = {
    "forprofit_by_state": (cross_survey.forprofit_by_state, cross_survey.FORPROFIT_BY_STATE_SQL),
    "nonprofit_by_state": (cross_survey.nonprofit_by_state, cross_survey.NONPROFIT_BY_STATE_SQL),
    "local_government_by_state": (cross_survey.local_government_by_state,
                                  cross_survey.LOCAL_GOVERNMENT_BY_STATE_SQL),
    "treatment_by_group_therapy": (cross_survey.treatment_by_group_therapy,
                                   cross_survey.TREATMENT_BY_GROUP_THERAPY_SQL),
    "sa_treatment_by_state": (cross_survey.sa_treatment_by_state,
                              cross_survey.SA_TREATMENT_BY_STATE_SQL),
    "ownership_labels": (cross_survey.ownership_labels, cross_survey.OWNERSHIP_LABELS_SQL),
    "ownership_by_state_both_surveys": (cross_survey.ownership_by_state_both_surveys,
                                        cross_survey.OWNERSHIP_BY_STATE_BOTH_SURVEYS_SQL),
    "list_substance_treatment": (mh_analysis.list_substance_treatment,
                                 mh_analysis.LIST_SUBSTANCE_TREATMENT_SQL),
    "list_family_education_missing": (mh_analysis.list_family_education_missing,
                                      mh_analysis.LIST_FAMILY_EDUCATION_MISSING_SQL),
    "list_veterans_agency": (mh_analysis.list_veterans_agency,
                             mh_analysis.LIST_VETERANS_AGENCY_SQL),
    "list_self_payment": (mh_analysis.list_self_payment, mh_analysis.LIST_SELF_PAYMENT_SQL),
    "list_accepts_seniors": (mh_analysis.list_accepts_seniors,
                             mh_analysis.LIST_ACCEPTS_SENIORS_SQL),
    "list_no_suicide_prevention": (mh_analysis.list_no_suicide_prevention,
                                   mh_analysis.LIST_NO_SUICIDE_PREVENTION_SQL),
    "pairs_accept_children": (mh_analysis.pairs_accept_children,
                              mh_analysis.PAIRS_ACCEPT_CHILDREN_SQL),
    "pairs_no_cognitive_therapy": (mh_analysis.pairs_no_cognitive_therapy,
                                   mh_analysis.PAIRS_NO_COGNITIVE_THERAPY_SQL),
    "pairs_nonprofit": (mh_analysis.pairs_nonprofit, mh_analysis.PAIRS_NONPROFIT_SQL),
    "pairs_supported_employment": (mh_analysis.pairs_supported_employment,
                                   mh_analysis.PAIRS_SUPPORTED_EMPLOYMENT_SQL),
    "pairs_no_dementia_care": (mh_analysis.pairs_no_dementia_care,
                               mh_analysis.PAIRS_NO_DEMENTIA_CARE_SQL),
    "pairs_texas": (mh_analysis.pairs_texas, mh_analysis.PAIRS_TEXAS_SQL),
    "outpatient_pairs_by_state": (mh_analysis.outpatient_pairs_by_state,
                                  mh_analysis.OUTPATIENT_PAIRS_BY_STATE_SQL),
    "trauma_pairs_by_case": (mh_analysis.trauma_pairs_by_case,
                             mh_analysis.TRAUMA_PAIRS_BY_CASE_SQL),
    "primary_care_pairs_by_case": (mh_analysis.primary_care_pairs_by_case,
                                   mh_analysis.PRIMARY_CARE_PAIRS_BY_CASE_SQL),
    "children_by_state": (mh_analysis.children_by_state, mh_analysis.CHILDREN_BY_STATE_SQL),
    "outpatient_selected_states": (mh_analysis.outpatient_selected_states,
                                   mh_analysis.OUTPATIENT_SELECTED_STATES_SQL),
    "children_selected_types": (mh_analysis.children_selected_types,
                                mh_analysis.CHILDREN_SELECTED_TYPES_SQL),
    "children_in_texas": (mh_analysis.children_in_texas, mh_analysis.CHILDREN_IN_TEXAS_SQL),
    "texas_outpatient_by_type": (mh_analysis.texas_outpatient_by_type,
                                 mh_analysis.TEXAS_OUTPATIENT_BY_TYPE_SQL),
    "cases_with_primary_care": (mh_analysis.cases_with_primary_care,
                                mh_analysis.CASES_WITH_PRIMARY_CARE_SQL),
    "cases_accepting_children": (mh_analysis.cases_accepting_children,
                                 mh_analysis.CASES_ACCEPTING_CHILDREN_SQL),
    "deaths_in_march": (daily.deaths_in_march, daily.DEATHS_IN_MARCH_SQL),
    "deaths_in_may": (daily.deaths_in_may, daily.DEATHS_IN_MAY_SQL),
    "confirmed_cases_in_march": (daily.confirmed_cases_in_march,
                                 daily.CONFIRMED_CASES_IN_MARCH_SQL),
    "confirmed_cases_in_may": (daily.confirmed_cases_in_may, daily.CONFIRMED_CASES_IN_MAY_SQL),
    "daily_comparison_all_dates": (daily.daily_comparison_all_dates,
                                   daily.DAILY_COMPARISON_ALL_DATES_SQL),
    "list_country_days": (partial(daily.list_country_days, territory=TERRITORY),
                          daily.LIST_COUNTRY_DAYS_SQL.format(territory=TERRITORY)),
    "validate_daily_counts": (daily.validate_daily_counts, daily.VALIDATE_DAILY_COUNTS_SQL),
    "weekly_counts_by_state": (daily.weekly_counts_by_state, daily.WEEKLY_COUNTS_BY_STATE_SQL),
    "rolling_week_cases_by_territory": (daily.rolling_week_cases_by_territory,
                                        daily.ROLLING_WEEK_CASES_BY_TERRITORY_SQL),
    "check_staging_keys": (checks.check_staging_keys, checks.CHECK_STAGING_KEYS_SQL),
    "check_modelled_keys": (checks.check_modelled_keys, checks.CHECK_MODELLED_KEYS_SQL),
    "check_sa_foreign_keys": (checks.check_sa_foreign_keys, checks.CHECK_SA_FOREIGN_KEYS_SQL),
    "check_treatment_code_coverage": (checks.check_treatment_code_coverage,
                                      checks.CHECK_TREATMENT_CODE_COVERAGE_SQL),
    "check_ownership_null": (checks.check_ownership_null, checks.CHECK_OWNERSHIP_NULL_SQL),
    "check_ownership_code_coverage": (checks.check_ownership_code_coverage,
                                      checks.CHECK_OWNERSHIP_CODE_COVERAGE_SQL),
    "answer_code_profile": (profiles.answer_code_profile, profiles.ANSWER_CODE_PROFILE_SQL),
    "duplicate_source_ids": (profiles.duplicate_source_ids, profiles.DUPLICATE_SOURCE_IDS_SQL),
    "repair_sa_state_codes": (profiles.repair_sa_state_codes, profiles.REPAIR_SA_STATE_CODES_SQL),
    "upsert_sa_corrections": (upserts.upsert_sa_corrections, upserts.UPSERT_SA_CORRECTIONS_SQL),
    "upsert_mh_waves": (upserts.upsert_mh_waves, upserts.UPSERT_MH_WAVES_SQL),
    "sa_correction_report": (upserts.sa_correction_report, upserts.SA_CORRECTION_REPORT_SQL),
    "sa_correction_delays": (upserts.sa_correction_delays, upserts.SA_CORRECTION_DELAYS_SQL),
    "mh_late_files_by_wave": (upserts.mh_late_files_by_wave, upserts.MH_LATE_FILES_BY_WAVE_SQL),
    "merge_wave_deliveries": (deliveries.merge_wave_deliveries, deliveries.MERGE_WAVE_DELIVERIES_SQL),
    "build_daily_series": (series.build_daily_series, series.BUILD_DAILY_SERIES_SQL),
    "outbreak_periods": (series.outbreak_periods, series.OUTBREAK_PERIODS_SQL),
    "fill_missing_answers": (panel.fill_missing_answers, panel.FILL_MISSING_ANSWERS_SQL),
    "weight_survey_waves": (panel.weight_survey_waves, panel.WEIGHT_SURVEY_WAVES_SQL),
    "build_sa_history": (panel.build_sa_history, panel.BUILD_SA_HISTORY_SQL),
    "delivered_answer_drift": (drift.delivered_answer_drift, drift.DELIVERED_ANSWER_DRIFT_SQL),
    "load_mh_wave_files": (loading.load_mh_wave_files, loading.LOAD_MH_WAVE_FILES_SQL),
    "load_sa_wave_files": (loading.load_sa_wave_files, loading.LOAD_SA_WAVE_FILES_SQL),
    "wave_file_rejects": (loading.wave_file_rejects, loading.WAVE_FILE_REJECTS_SQL),
    "wave_header_drift": (loading.wave_header_drift, loading.WAVE_HEADER_DRIFT_SQL),
    "service_prevalence_by_year": (profiles.service_prevalence_by_year,
                                   profiles.SERVICE_PREVALENCE_BY_YEAR_SQL),
    "mh_service_prevalence_by_facility_type": (
        profiles.mh_service_prevalence_by_facility_type,
        profiles.MH_SERVICE_PREVALENCE_BY_FACILITY_TYPE_SQL),
    "treatment_facilities_by_state": (cross_survey.treatment_facilities_by_state,
                                      cross_survey.TREATMENT_FACILITIES_BY_STATE_SQL),
    "mh_ownership_trend": (profiles.mh_ownership_trend, profiles.MH_OWNERSHIP_TREND_SQL),
    "facility_counts_by_state_and_wave": (
        cross_survey.facility_counts_by_state_and_wave,
        cross_survey.FACILITY_COUNTS_BY_STATE_AND_WAVE_SQL),
    "model_mh_information": (jobs.model_mh_information, entities.MH_INFORMATION_SQL),
    "model_mh_treatment": (jobs.model_mh_treatment, entities.MH_TREATMENT_SQL),
    "model_mh_services": (jobs.model_mh_services, entities.MH_SERVICES_SQL),
    "decode_mh_information": (jobs.decode_mh_information, entities.MH_INFORMATION_DECODED_SQL),
    "decode_mh_treatment": (jobs.decode_mh_treatment, entities.MH_TREATMENT_DECODED_SQL),
    "decode_mh_services": (jobs.decode_mh_services, entities.MH_SERVICES_DECODED_SQL),
    "refresh_mh": (jobs.refresh_mh, jobs.REFRESH_MH_SQL),
    "refresh_sa": (jobs.refresh_sa, jobs.REFRESH_SA_SQL),
    "college_table_counts": (jobs.college_table_counts, jobs.COLLEGE_TABLE_COUNTS_SQL),
    "publish_analysis_views": (views.publish_analysis_views, views.PUBLISH_ANALYSIS_VIEWS_SQL),
    "stream_sa_wave_ingest": (sa_ingest.stream_sa_wave_ingest, upserts.UPSERT_SA_CORRECTIONS_SQL),
    "stream_daily_reports": (daily_reports.stream_daily_reports,
                             daily_reports.STREAM_DAILY_REPORTS_SQL),
}

# SA entities carry position keys that SQL over a view cannot see; they are
# compared without CASEID.
WITHOUT_KEYS = {
    "model_sa_information": (jobs.model_sa_information, entities.SA_INFORMATION_SQL),
    "model_sa_treatment": (jobs.model_sa_treatment, entities.SA_TREATMENT_SQL),
    "model_sa_services": (jobs.model_sa_services, entities.SA_SERVICES_SQL),
    "decode_sa_information": (jobs.decode_sa_information, entities.SA_INFORMATION_DECODED_SQL),
    "decode_sa_treatment": (jobs.decode_sa_treatment, entities.SA_TREATMENT_DECODED_SQL),
    "decode_sa_services": (jobs.decode_sa_services, entities.SA_SERVICES_DECODED_SQL),
}


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, cons, data, name):
    path, con = cons[data]
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, path), con, sql)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITHOUT_KEYS))
def test_sa_entity_matches_reference_sql_without_keys(spark, cons, data, name):
    path, con = cons[data]
    fn, sql = WITHOUT_KEYS[name]
    df = fn(spark, path)
    assert df.columns[0] == "CASEID"
    assert_same_rows(df.drop("CASEID"), con, sql)
