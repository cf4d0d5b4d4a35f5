"""Published analysis views over stored tables.

Each view is stored in the catalog as SQL over stored tables (never over
session-scoped data), so it outlives the session that created it. Pair totals
are written with both join sides aggregated first, as in the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelake.plans import cross_survey as _cs
from wavelake.plans import daily as _daily
from wavelake.plans import mh_analysis as _mh
from wavelake.plans.daily import COUNTRY_TABLE, MARCH_DAY, MAY_DAY, STATE_TABLE
from wavelake.plans.jobs import MODELLED, decode_table, ensure_decoded, row_counts
from wavelake.sources.tables import table_path
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import MH_ENTITIES, SA_ENTITIES

VIEW_NAMESPACE = "analysis"
DAILY_NAMESPACE = "daily"


def _pairs_by_state_sql(mh: str, sa: str, code: int, pair_count: bool) -> str:
    left = "COUNT(*)" if pair_count else "SUM(OWNERSHP)"
    return f"""
SELECT l.lst, SUM(l.v * r.n) AS ownershp
FROM (SELECT OWNERSHP, LST AS lst, {left} AS v FROM {mh} WHERE OWNERSHP = {code}
      GROUP BY OWNERSHP, LST) l
JOIN (SELECT OWNERSHP, COUNT(*) AS n FROM {sa} WHERE OWNERSHP = {code} GROUP BY OWNERSHP) r
  ON l.OWNERSHP = r.OWNERSHP
GROUP BY l.lst"""


def _daily_sql(countries: str, states: str, day: str, measure: str, c_alias: str,
               s_alias: str) -> str:
    return f"""
SELECT l.s * r.n AS {c_alias}, l.n * r.s AS {s_alias}
FROM (SELECT date, countries_and_territories, COUNT(*) AS n, SUM({measure}) AS s
      FROM {countries} WHERE date = DATE'{day}' GROUP BY date, countries_and_territories) l
JOIN (SELECT date, COUNT(*) AS n, SUM({measure}) AS s
      FROM {states} WHERE date = DATE'{day}' GROUP BY date) r
  ON l.date = r.date"""


def view_bodies(t: dict[str, str]) -> dict[str, str]:
    """SQL of the ten views, given catalog names of the stored tables."""
    info, treat = t["mh_information"], t["mh_treatment"]
    sa_info, sa_treat = t["sa_information"], t["sa_treatment"]
    countries, states = t[COUNTRY_TABLE], t[STATE_TABLE]
    return {
        "v_childad_facilities_states": f"""
SELECT LST AS lst, SUM(CHILDAD) AS childad FROM {info} GROUP BY LST ORDER BY lst""",
        "v_settingop_facilities_states": f"""
SELECT l.lst, SUM(l.s * r.n) AS settingop
FROM (SELECT OWNERSHP, LST AS lst, SUM(SETTINGOP) AS s FROM {info} GROUP BY OWNERSHP, LST) l
JOIN (SELECT OWNERSHP, COUNT(*) AS n FROM {info} GROUP BY OWNERSHP) r ON l.OWNERSHP = r.OWNERSHP
GROUP BY l.lst ORDER BY l.lst""",
        "v_outpatient_facilities": f"""
SELECT FACILITYTYPE AS facilitytype, SUM(SETTINGOP) AS settingop FROM {info}
WHERE CASEID IN (SELECT CASEID FROM {info} WHERE LST = 'TX') GROUP BY FACILITYTYPE""",
        "v_sa_private_forprofit_facilities": _pairs_by_state_sql(info, sa_info, 1, False),
        "v_sa_private_nonprofit_facilities": _pairs_by_state_sql(info, sa_info, 2, True),
        "v_sa_grpthrpy_treatmt_facilities": f"""
SELECT l.treatgrpthrpy, SUM(l.n * r.n) AS count
FROM (SELECT TREATMT, TREATGRPTHRPY AS treatgrpthrpy, COUNT(*) AS n FROM {treat}
      WHERE TREATMT = 'Yes' GROUP BY TREATMT, TREATGRPTHRPY) l
JOIN (SELECT TREATMT, COUNT(*) AS n FROM {sa_treat} WHERE TREATMT = 'Yes' GROUP BY TREATMT) r
  ON l.TREATMT = r.TREATMT
GROUP BY l.treatgrpthrpy""",
        "v_deaths_in_march": _daily_sql(countries, states, MARCH_DAY, "deaths",
                                        "deathsbycountry", "deathsbystate"),
        "v_deaths_in_may": _daily_sql(countries, states, MAY_DAY, "deaths",
                                      "deathsbycountry", "deathsbystate"),
        "v_confirmed_cases_in_march": _daily_sql(countries, states, MARCH_DAY, "confirmed_cases",
                                                 "confirmedcasesbycountry",
                                                 "confirmedcasesbystate"),
        "v_confirmed_cases_in_may": _daily_sql(countries, states, MAY_DAY, "confirmed_cases",
                                               "confirmedcasesbycountry", "confirmedcasesbystate"),
    }


def publish_views(wh: Warehouse, tables: dict[str, str]) -> dict[str, DataFrame]:
    """Create or replace the ten views; returns them by name."""
    return {name: wh.create_view(VIEW_NAMESPACE, name, body)
            for name, body in view_bodies(tables).items()}


def publish_analysis_views(spark: SparkSession, data_dir: str, rebuild: bool = False
                           ) -> DataFrame:
    """Publish the ten views over the stored decoded tables and the daily
    tables (exposed in place), and report the views' row counts.

    Decoded tables made from the input as it is now are used as they are;
    missing and outdated ones (or all, with ``rebuild``) are made first.
    """
    wh = Warehouse.for_input(spark, data_dir)
    names: dict[str, str] = {}
    for entity in MH_ENTITIES + SA_ENTITIES:
        ns, table = MODELLED[entity.survey], f"{entity.table}_decoded"
        if rebuild:
            decode_table(spark, data_dir, entity.table)
        else:
            ensure_decoded(spark, data_dir, [entity])
        names[entity.table] = wh.name(ns, table)
    for daily in (COUNTRY_TABLE, STATE_TABLE):
        wh.register(DAILY_NAMESPACE, daily, table_path(data_dir, daily))
        names[daily] = wh.name(DAILY_NAMESPACE, daily)
    views = publish_views(wh, names)
    return row_counts(views).withColumnRenamed("table_name", "view_name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): each view's row count is its query's row count.
# ---------------------------------------------------------------------------


def _count_sql(view: str, sql: str) -> str:
    return f"SELECT '{view}' AS view_name, CAST(COUNT(*) AS BIGINT) AS rows FROM ({sql})"


PUBLISH_ANALYSIS_VIEWS_SQL = "\nUNION ALL\n".join([
    _count_sql("v_childad_facilities_states", _mh.CHILDREN_BY_STATE_SQL),
    _count_sql("v_settingop_facilities_states", _mh.OUTPATIENT_PAIRS_BY_STATE_SQL),
    _count_sql("v_outpatient_facilities", _mh.TEXAS_OUTPATIENT_BY_TYPE_SQL),
    _count_sql("v_sa_private_forprofit_facilities", _cs.FORPROFIT_BY_STATE_SQL),
    _count_sql("v_sa_private_nonprofit_facilities", _cs.NONPROFIT_BY_STATE_SQL),
    _count_sql("v_sa_grpthrpy_treatmt_facilities", _cs.TREATMENT_BY_GROUP_THERAPY_SQL),
    _count_sql("v_deaths_in_march", _daily.DEATHS_IN_MARCH_SQL),
    _count_sql("v_deaths_in_may", _daily.DEATHS_IN_MAY_SQL),
    _count_sql("v_confirmed_cases_in_march", _daily.CONFIRMED_CASES_IN_MARCH_SQL),
    _count_sql("v_confirmed_cases_in_may", _daily.CONFIRMED_CASES_IN_MAY_SQL),
])
