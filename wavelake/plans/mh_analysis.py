"""MH analysis: wave listings, self-join samples and totals, subquery sums.

Self-join totals never build the pairs: a pair total over a self-join on a
code is a per-row value times the number of rows sharing the code, so the
plans count rows per code (a tiny aggregate) and join that back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import pair_sample, pair_totals, with_group_size
from wavelake.plans.entities import (
    MH_INFORMATION_DECODED_SQL, MH_INFORMATION_SQL, MH_SERVICES_DECODED_SQL, MH_SERVICES_SQL,
    MH_TREATMENT_DECODED_SQL, MH_TREATMENT_SQL, decoded, mh_responses, modelled,
)

# ---------------------------------------------------------------------------
# Listings of one staged wave
# ---------------------------------------------------------------------------


def list_wave(responses: DataFrame, year: int, column: str, value: int,
              order: Sequence[str]) -> DataFrame:
    """Every staged row of one wave whose ``column`` equals ``value`` (NULL never
    matches), all columns, repeats kept, ordered by ``order`` ascending with
    NULLs first. The wave and value filters reach the Parquet scan.

    The source id and delivery time follow as tiebreakers: order among equal
    keys is free, and the extra keys let the range partitioner split one hot
    value (a large state) over many tasks instead of sorting it in one.
    """
    rows = responses.where((F.col("wave_year") == year) & (F.col(column) == value))
    keys = list(order) + [c for c in ("caseid", "loaded_at") if c not in order]
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in keys])


def list_substance_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """2012 wave, facilities offering substance use treatment, by state."""
    return list_wave(mh_responses(spark, data_dir), 2012, "treatmt", 1, ["lst"])


def list_family_education_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """2014 wave, family psychoeducation answered with the Missing code -1."""
    return list_wave(mh_responses(spark, data_dir), 2014, "fampsyched", -1, ["caseid"])


def list_veterans_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """2015 wave, facilities run by a veterans affairs agency (code 6)."""
    return list_wave(mh_responses(spark, data_dir), 2015, "publicagency", 6, ["caseid", "lst"])


def list_self_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 wave, facilities accepting self-payment, by public agency code."""
    return list_wave(mh_responses(spark, data_dir), 2016, "revchk1", 1, ["publicagency"])


def list_accepts_seniors(spark: SparkSession, data_dir: str) -> DataFrame:
    """2017 wave, facilities accepting seniors, by state."""
    return list_wave(mh_responses(spark, data_dir), 2017, "seniors", 1, ["lst"])


def list_no_suicide_prevention(spark: SparkSession, data_dir: str) -> DataFrame:
    """2018 wave, facilities without suicide prevention services."""
    return list_wave(mh_responses(spark, data_dir), 2018, "mhsuicide", 0, ["caseid"])


# ---------------------------------------------------------------------------
# Self-join samples: 12 pairs of rows sharing one value
# ---------------------------------------------------------------------------

PAIR_SAMPLE_SIZE = 12


def sample_pairs(table: DataFrame, key: str, value, output: str,
                 n: int = PAIR_SAMPLE_SIZE) -> DataFrame:
    """``n`` pairs of rows with ``key`` = ``value`` joined to each other on
    ``key``; the left row's ``output`` for each pair."""
    return pair_sample(table.where(F.col(key) == value), key, output, "CASEID", n)


def pairs_accept_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of MH information rows accepting children; SETTINGIP."""
    return sample_pairs(modelled(spark, data_dir, "mh_information"), "CHILDAD", 1, "SETTINGIP")


def pairs_no_cognitive_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of MH treatment rows without cognitive therapy."""
    return sample_pairs(modelled(spark, data_dir, "mh_treatment"), "TREATCOGTHRPY", 0,
                        "ALZHDEMENTIA")


def pairs_nonprofit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of private non-profit MH information rows; states."""
    return sample_pairs(modelled(spark, data_dir, "mh_information"), "OWNERSHP", 2, "LST")


def pairs_supported_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of MH services rows with supported employment."""
    return sample_pairs(modelled(spark, data_dir, "mh_services"), "SUPPEMPLOY", 1, "SUPPHOUSING")


def pairs_no_dementia_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of MH treatment rows without dementia care; keys."""
    return sample_pairs(modelled(spark, data_dir, "mh_treatment"), "ALZHDEMENTIA", 0, "CASEID")


def pairs_texas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve self-join pairs of Texas MH information rows; facility types."""
    return sample_pairs(modelled(spark, data_dir, "mh_information"), "LST", "TX", "FACILITYTYPE")


# ---------------------------------------------------------------------------
# Totals over self-join pairs
# ---------------------------------------------------------------------------


def self_pair_sums_by(table: DataFrame, key: str, by: str, measure: str, out_by: str,
                      out_measure: str) -> DataFrame:
    """Per ``by`` value: ``measure`` summed over all pairs of rows sharing ``key``."""
    rows = table.select(key, F.col(by).alias(out_by), measure)
    return pair_totals(rows, table.select(key), on=[key], by=[out_by],
                       left_sums=[(out_measure, measure)])


def self_pair_sums_per_row(table: DataFrame, key: str, measure: str, out_measure: str
                           ) -> DataFrame:
    """Per row with a non-NULL ``key``: ``measure`` summed over its pairs, i.e.
    the row's value times the rows sharing its key. Ordered by caseid.

    ``key`` is a yes/no label here (at most two non-NULL values), so the
    per-label row counts are broadcast back to the rows.
    """
    sized = with_group_size(table.select("CASEID", key, measure), key, "_rows",
                            bounded_keys=True)
    return sized.select(F.col("CASEID").alias("caseid"),
                        (F.col(measure) * F.col("_rows")).alias(out_measure)).orderBy("caseid")


def outpatient_pairs_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, SETTINGOP summed over all pairs of MH information rows that
    share an ownership code. Ordered by lst."""
    info = decoded(spark, data_dir, "mh_information")
    return self_pair_sums_by(info, "OWNERSHP", "LST", "SETTINGOP", "lst", "settingop") \
        .orderBy(F.col("lst").asc_nulls_first())


def trauma_pairs_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MH treatment row, trauma therapy summed over its pairs on TREATMT."""
    return self_pair_sums_per_row(decoded(spark, data_dir, "mh_treatment"), "TREATMT",
                                  "TREATTRAUMATHRPY", "treattraumathrpy")


def primary_care_pairs_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MH services row, primary care summed over its pairs on MHCHRONIC."""
    return self_pair_sums_per_row(decoded(spark, data_dir, "mh_services"), "MHCHRONIC",
                                  "PRIMARYCARE", "primarycare")


# ---------------------------------------------------------------------------
# Grouped sums and key subqueries over decoded MH information
# ---------------------------------------------------------------------------


def group_sum(table: DataFrame, by: str, measure: str, keep: Sequence | None = None
              ) -> DataFrame:
    """``measure`` summed per ``by`` value (NULL is a group); ``keep`` limits the
    groups to listed values, applied before the aggregate."""
    rows = table if keep is None else table.where(F.col(by).isin(list(keep)))
    return rows.groupBy(F.col(by).alias(by.lower())).agg(F.sum(measure).alias(measure.lower()))


def children_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """CHILDAD summed per MH state, ordered by state."""
    return group_sum(decoded(spark, data_dir, "mh_information"), "LST", "CHILDAD") \
        .orderBy(F.col("lst").asc_nulls_first())


DEFAULT_STATES = ("TX", "FL", "CA", "NY")
DEFAULT_FACILITY_TYPES = (7, 8, 1)


def outpatient_selected_states(spark: SparkSession, data_dir: str,
                               states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """SETTINGOP summed per listed state (exact spelling)."""
    return group_sum(decoded(spark, data_dir, "mh_information"), "LST", "SETTINGOP", states)


def children_selected_types(spark: SparkSession, data_dir: str,
                            types: Sequence[int] = DEFAULT_FACILITY_TYPES) -> DataFrame:
    """CHILDAD summed per listed facility type."""
    return group_sum(decoded(spark, data_dir, "mh_information"), "FACILITYTYPE", "CHILDAD", types)


def rows_in_state(info: DataFrame, state: str) -> DataFrame:
    """Rows whose CASEID is among the CASEIDs of rows located in ``state``
    (a semi-join on the key subquery), for tables that repeat a key; where keys
    are unique a filter on ``LST`` gives the same rows in one scan."""
    keys = info.where(F.col("LST") == state).select("CASEID")
    return info.join(keys, "CASEID", "left_semi")


def children_in_texas(spark: SparkSession, data_dir: str, state: str = "TX") -> DataFrame:
    """One row: CHILDAD summed over rows located in ``state``."""
    info = decoded(spark, data_dir, "mh_information")
    return info.where(F.col("LST") == state).agg(F.sum("CHILDAD").alias("childad"))


def texas_outpatient_by_type(spark: SparkSession, data_dir: str, state: str = "TX") -> DataFrame:
    """SETTINGOP summed per facility type over Texas MH information rows."""
    info = decoded(spark, data_dir, "mh_information")
    return group_sum(info.where(F.col("LST") == state), "FACILITYTYPE", "SETTINGOP")


def keys_with(table: DataFrame, flag: str, join_key: str) -> DataFrame:
    """Distinct keys of rows with ``flag`` = 1 that take part in a self-join on
    ``join_key``; the self-join only removes rows whose ``join_key`` is NULL."""
    rows = table.where((F.col(flag) == 1) & F.col(join_key).isNotNull())
    return rows.select(F.col("CASEID").alias("caseid")).distinct().orderBy("caseid")


def cases_with_primary_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of MH services rows offering integrated primary care with a MHCHRONIC label."""
    return keys_with(decoded(spark, data_dir, "mh_services"), "PRIMARYCARE", "MHCHRONIC")


def cases_accepting_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of MH information rows accepting children that have an ownership code."""
    return keys_with(decoded(spark, data_dir, "mh_information"), "CHILDAD", "OWNERSHP")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written as the plain self-joins and subqueries.
# ---------------------------------------------------------------------------


def _list_sql(year: int, column: str, value: int) -> str:
    return f"SELECT * FROM mh_responses WHERE wave_year = {year} AND {column} = {value}"


LIST_SUBSTANCE_TREATMENT_SQL = _list_sql(2012, "treatmt", 1)
LIST_FAMILY_EDUCATION_MISSING_SQL = _list_sql(2014, "fampsyched", -1)
LIST_VETERANS_AGENCY_SQL = _list_sql(2015, "publicagency", 6)
LIST_SELF_PAYMENT_SQL = _list_sql(2016, "revchk1", 1)
LIST_ACCEPTS_SENIORS_SQL = _list_sql(2017, "seniors", 1)
LIST_NO_SUICIDE_PREVENTION_SQL = _list_sql(2018, "mhsuicide", 0)


def _pairs_sql(entity_sql: str, key: str, value: str, output: str) -> str:
    return f"""
SELECT l.{output} FROM ({entity_sql}) l JOIN ({entity_sql}) r ON l.{key} = r.{key}
WHERE l.{key} = {value}
ORDER BY l.{output} NULLS FIRST, l.CASEID, r.CASEID
LIMIT 12"""


PAIRS_ACCEPT_CHILDREN_SQL = _pairs_sql(MH_INFORMATION_SQL, "CHILDAD", "1", "SETTINGIP")
PAIRS_NO_COGNITIVE_THERAPY_SQL = _pairs_sql(MH_TREATMENT_SQL, "TREATCOGTHRPY", "0", "ALZHDEMENTIA")
PAIRS_NONPROFIT_SQL = _pairs_sql(MH_INFORMATION_SQL, "OWNERSHP", "2", "LST")
PAIRS_SUPPORTED_EMPLOYMENT_SQL = _pairs_sql(MH_SERVICES_SQL, "SUPPEMPLOY", "1", "SUPPHOUSING")
PAIRS_NO_DEMENTIA_CARE_SQL = _pairs_sql(MH_TREATMENT_SQL, "ALZHDEMENTIA", "0", "CASEID")
PAIRS_TEXAS_SQL = _pairs_sql(MH_INFORMATION_SQL, "LST", "'TX'", "FACILITYTYPE")

OUTPATIENT_PAIRS_BY_STATE_SQL = f"""
SELECT l.LST AS lst, CAST(SUM(l.SETTINGOP) AS BIGINT) AS settingop
FROM ({MH_INFORMATION_DECODED_SQL}) l JOIN ({MH_INFORMATION_DECODED_SQL}) r
  ON l.OWNERSHP = r.OWNERSHP
GROUP BY l.LST"""

TRAUMA_PAIRS_BY_CASE_SQL = f"""
SELECT l.CASEID AS caseid, CAST(SUM(l.TREATTRAUMATHRPY) AS BIGINT) AS treattraumathrpy
FROM ({MH_TREATMENT_DECODED_SQL}) l JOIN ({MH_TREATMENT_DECODED_SQL}) r ON l.TREATMT = r.TREATMT
GROUP BY l.CASEID"""

PRIMARY_CARE_PAIRS_BY_CASE_SQL = f"""
SELECT l.CASEID AS caseid, CAST(SUM(l.PRIMARYCARE) AS BIGINT) AS primarycare
FROM ({MH_SERVICES_DECODED_SQL}) l JOIN ({MH_SERVICES_DECODED_SQL}) r ON l.MHCHRONIC = r.MHCHRONIC
GROUP BY l.CASEID"""

CHILDREN_BY_STATE_SQL = f"""
SELECT LST AS lst, CAST(SUM(CHILDAD) AS BIGINT) AS childad
FROM ({MH_INFORMATION_DECODED_SQL}) GROUP BY LST"""

OUTPATIENT_SELECTED_STATES_SQL = f"""
SELECT LST AS lst, CAST(SUM(SETTINGOP) AS BIGINT) AS settingop
FROM ({MH_INFORMATION_DECODED_SQL}) GROUP BY LST HAVING LST = 'TX' OR LST = 'FL' OR LST = 'CA'
  OR LST = 'NY'"""

CHILDREN_SELECTED_TYPES_SQL = f"""
SELECT FACILITYTYPE AS facilitytype, CAST(SUM(CHILDAD) AS BIGINT) AS childad
FROM ({MH_INFORMATION_DECODED_SQL}) GROUP BY FACILITYTYPE HAVING FACILITYTYPE IN (7, 8, 1)"""

CHILDREN_IN_TEXAS_SQL = f"""
WITH info AS ({MH_INFORMATION_DECODED_SQL})
SELECT CAST(SUM(CHILDAD) AS BIGINT) AS childad FROM info
WHERE CASEID IN (SELECT CASEID FROM info WHERE LST = 'TX')"""

TEXAS_OUTPATIENT_BY_TYPE_SQL = f"""
WITH info AS ({MH_INFORMATION_DECODED_SQL})
SELECT FACILITYTYPE AS facilitytype, CAST(SUM(SETTINGOP) AS BIGINT) AS settingop FROM info
WHERE CASEID IN (SELECT CASEID FROM info WHERE LST = 'TX')
GROUP BY FACILITYTYPE"""

CASES_WITH_PRIMARY_CARE_SQL = f"""
SELECT l.CASEID AS caseid
FROM ({MH_SERVICES_DECODED_SQL}) l JOIN ({MH_SERVICES_DECODED_SQL}) r ON l.MHCHRONIC = r.MHCHRONIC
WHERE l.PRIMARYCARE = 1
GROUP BY l.CASEID"""

CASES_ACCEPTING_CHILDREN_SQL = f"""
SELECT l.CASEID AS caseid
FROM ({MH_INFORMATION_DECODED_SQL}) l JOIN ({MH_INFORMATION_DECODED_SQL}) r
  ON l.OWNERSHP = r.OWNERSHP
WHERE l.CHILDAD = 1
GROUP BY l.CASEID"""
