"""Cross-survey analysis: decoded MH rows joined to decoded SA rows.

The joins are on a code with a handful of values (ownership, treatment), so
the pair totals come from :func:`wavelake.operators.pair_totals`: both sides
are aggregated per code first and the join sees one row per code. A state's
figure is its MH rows times the nationwide SA matches; the numbers are totals
over pairs, as the published views define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.functions import label_codes, repair_sa_text
from wavelake.operators import one_per_key, pair_totals
from wavelake.plans.entities import (
    MH_INFORMATION_DECODED_SQL, MH_TREATMENT_DECODED_SQL, SA_INFORMATION_DECODED_SQL,
    SA_TREATMENT_DECODED_SQL, canonical_sa, decoded, mh_responses, sa_unkeyed,
)
from wavelake.plans.upserts import UPSERT_SA_CORRECTIONS_SQL, sa_canonical_rows, sa_current
from wavelake.sources.tables import read_table
from wavelake.surveys import MH_OWNERSHIP_LABELS, SA_OWNERSHIP_LABELS, SA_WAVES_MODELLED

FOR_PROFIT, NON_PROFIT, LOCAL_GOVERNMENT = 1, 2, 4


def ownership_pairs_by_state(mh_info: DataFrame, sa_info: DataFrame, code: int,
                             count_pairs: bool) -> DataFrame:
    """Per MH state, totals over MH x SA pairs sharing ownership ``code``.

    ``count_pairs`` gives the number of pairs; otherwise the left OWNERSHP is
    summed over the pairs. Both columns are named ``ownershp``.
    """
    left = mh_info.where(F.col("OWNERSHP") == code).select("OWNERSHP", F.col("LST").alias("lst"))
    right = sa_info.where(F.col("OWNERSHP") == code).select("OWNERSHP")
    if count_pairs:
        return pair_totals(left, right, on=["OWNERSHP"], by=["lst"], pair_count="ownershp")
    return pair_totals(left, right, on=["OWNERSHP"], by=["lst"],
                       left_sums=[("ownershp", "OWNERSHP")])


def forprofit_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MH state: private for-profit MH rows paired with all for-profit SA
    rows on ownership; OWNERSHP summed over the pairs."""
    return ownership_pairs_by_state(decoded(spark, data_dir, "mh_information"),
                                    decoded(spark, data_dir, "sa_information", keys=False),
                                    FOR_PROFIT, count_pairs=False)


def nonprofit_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MH state: the number of private non-profit MH x SA pairs."""
    return ownership_pairs_by_state(decoded(spark, data_dir, "mh_information"),
                                    decoded(spark, data_dir, "sa_information", keys=False),
                                    NON_PROFIT, count_pairs=True)


def local_government_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per MH state: local-government MH x SA pairs (code 4). MH codes ownership
    only 1 to 3, so this is normally empty."""
    return ownership_pairs_by_state(decoded(spark, data_dir, "mh_information"),
                                    decoded(spark, data_dir, "sa_information", keys=False),
                                    LOCAL_GOVERNMENT, count_pairs=True)


def treatment_pairs_by_group_therapy(mh_treat: DataFrame, sa_treat: DataFrame,
                                     label: str = "Yes") -> DataFrame:
    left = mh_treat.where(F.col("TREATMT") == label).select(
        "TREATMT", F.col("TREATGRPTHRPY").alias("treatgrpthrpy"))
    right = sa_treat.where(F.col("TREATMT") == label).select("TREATMT")
    return pair_totals(left, right, on=["TREATMT"], by=["treatgrpthrpy"], pair_count="count")


def treatment_by_group_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of MH and SA rows that both offer treatment, per MH group-therapy label."""
    return treatment_pairs_by_group_therapy(decoded(spark, data_dir, "mh_treatment"),
                                            decoded(spark, data_dir, "sa_treatment", keys=False))


def treatment_rows_by_repaired_state(keyed: DataFrame) -> DataFrame:
    """Per repaired SA state: rows that offer treatment.

    The treatment and the information entity share their keys, one per keyed
    row, so both columns are read from that row instead of joining the two. The
    information entity carries no wave year, so the 2017-only repair of '_5' is
    applied to every row (only 2017 deliveries carry it).
    """
    rows = canonical_sa(keyed).where(F.col("wave_year").isin(list(SA_WAVES_MODELLED)))
    return rows.where(F.col("treatmt") == 1).groupBy(repair_sa_text("state").alias("state")).agg(
        F.count(F.lit(1)).alias("facilities"))


def sa_treatment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA treatment rows offering treatment per repaired state of their facility."""
    return treatment_rows_by_repaired_state(sa_unkeyed(spark, data_dir))


def treatment_facilities_side_by_side(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Per state and wave: facilities offering substance use treatment in each
    survey, counting facilities rather than join pairs.

    MH: one row per source id, state trimmed and upper-cased. SA: the latest
    row per wave and source id, state repaired for its wave. Both sides are
    tagged and counted in one aggregate; a state or wave present in one
    survey only gets 0 for the other.
    """
    mh_fac = one_per_key(mh.select("caseid", "wave_year", "lst", "treatmt"), "caseid")
    sa_fac = sa_current(sa_canonical_rows(sa))
    rows = mh_fac.where(F.col("treatmt") == 1).select(
        F.upper(F.trim("lst")).alias("state"), "wave_year",
        F.lit(1).alias("_mh"), F.lit(0).alias("_sa")).unionByName(
        sa_fac.where(F.col("treatmt") == 1).select(
            repair_sa_text("state", "wave_year").alias("state"), "wave_year",
            F.lit(0).alias("_mh"), F.lit(1).alias("_sa")))
    return rows.groupBy("state", "wave_year").agg(
        F.sum("_mh").cast("bigint").alias("mh_facilities"),
        F.sum("_sa").cast("bigint").alias("sa_facilities"))


def treatment_facilities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities offering substance use treatment per state and wave, both surveys."""
    return treatment_facilities_side_by_side(mh_responses(spark, data_dir),
                                             read_table(spark, data_dir, "sa_responses"))


def coverage_by_wave(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Facilities per survey, state and wave, with the change against the
    previous wave present for that survey and state.

    MH: one row per source id, state trimmed and upper-cased. SA: the latest
    row per wave and source id, state repaired for its wave. The change is a
    window over the aggregated rows, which hold one row per wave of a state.
    """
    mh_fac = one_per_key(mh.select("caseid", "wave_year", "lst"), "caseid").select(
        F.lit("MH").alias("survey"), F.upper(F.trim("lst")).alias("state"), "wave_year")
    sa_fac = sa_current(sa_canonical_rows(sa)).select(
        F.lit("SA").alias("survey"), repair_sa_text("state", "wave_year").alias("state"),
        "wave_year")
    counts = mh_fac.unionByName(sa_fac).groupBy("survey", "state", "wave_year").agg(
        F.count(F.lit(1)).alias("facilities"))
    w = Window.partitionBy("survey", "state").orderBy("wave_year")
    return counts.select(
        "survey", "state", "wave_year", "facilities",
        F.lag("wave_year").over(w).alias("previous_wave"),
        (F.col("facilities") - F.lag("facilities").over(w)).alias("change"))


def facility_counts_by_state_and_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities per state and wave in each survey, with the change between waves."""
    return coverage_by_wave(mh_responses(spark, data_dir),
                            read_table(spark, data_dir, "sa_responses"))


def ownership_label_counts(mh_info: DataFrame, sa_info: DataFrame) -> DataFrame:
    """Rows per survey and ownership code, with the survey's label for it."""
    mh = mh_info.groupBy("OWNERSHP").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("MH").alias("survey"), F.col("OWNERSHP").alias("ownershp"),
        label_codes("OWNERSHP", MH_OWNERSHIP_LABELS).alias("label"), "rows")
    sa = sa_info.groupBy("OWNERSHP").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("SA").alias("survey"), F.col("OWNERSHP").alias("ownershp"),
        label_codes("OWNERSHP", SA_OWNERSHIP_LABELS).alias("label"), "rows")
    return mh.unionByName(sa)


def ownership_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per survey and ownership code with the survey's label."""
    return ownership_label_counts(decoded(spark, data_dir, "mh_information"),
                                  decoded(spark, data_dir, "sa_information", keys=False))


def ownership_side_by_side(mh_info: DataFrame, sa_info: DataFrame) -> DataFrame:
    """Rows per (state, ownership) in each survey, counting facilities, not pairs.

    MH states are trimmed and upper-cased; SA states are repaired. Both sides
    are tagged and counted in one aggregate (NULL state or code is a group),
    which needs no outer join.
    """
    mh = mh_info.select(F.upper(F.trim("LST")).alias("state"), F.col("OWNERSHP").alias("ownershp"),
                        F.lit(1).alias("_mh"), F.lit(0).alias("_sa"))
    sa = sa_info.select(repair_sa_text("STATE").alias("state"), F.col("OWNERSHP").alias("ownershp"),
                        F.lit(0).alias("_mh"), F.lit(1).alias("_sa"))
    return mh.unionByName(sa).groupBy("state", "ownershp").agg(
        F.sum("_mh").cast("bigint").alias("mh_rows"), F.sum("_sa").cast("bigint").alias("sa_rows"))


def ownership_by_state_both_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities per state and ownership code in each survey, side by side."""
    return ownership_side_by_side(decoded(spark, data_dir, "mh_information"),
                                  decoded(spark, data_dir, "sa_information", keys=False))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the plain joins, which test the pre-aggregated plans.
# ---------------------------------------------------------------------------

FORPROFIT_BY_STATE_SQL = f"""
SELECT l.LST AS lst, CAST(SUM(l.OWNERSHP) AS BIGINT) AS ownershp
FROM ({MH_INFORMATION_DECODED_SQL}) l
JOIN ({SA_INFORMATION_DECODED_SQL}) r ON l.OWNERSHP = r.OWNERSHP
WHERE l.OWNERSHP = 1
GROUP BY l.LST"""

NONPROFIT_BY_STATE_SQL = f"""
SELECT l.LST AS lst, CAST(COUNT(*) AS BIGINT) AS ownershp
FROM ({MH_INFORMATION_DECODED_SQL}) l
JOIN ({SA_INFORMATION_DECODED_SQL}) r ON l.OWNERSHP = r.OWNERSHP
WHERE l.OWNERSHP = 2
GROUP BY l.LST"""

LOCAL_GOVERNMENT_BY_STATE_SQL = f"""
SELECT l.LST AS lst, CAST(COUNT(*) AS BIGINT) AS ownershp
FROM ({MH_INFORMATION_DECODED_SQL}) l
JOIN ({SA_INFORMATION_DECODED_SQL}) r ON l.OWNERSHP = r.OWNERSHP
WHERE l.OWNERSHP = 4
GROUP BY l.LST"""

TREATMENT_BY_GROUP_THERAPY_SQL = f"""
SELECT l.TREATGRPTHRPY AS treatgrpthrpy, CAST(COUNT(*) AS BIGINT) AS count
FROM ({MH_TREATMENT_DECODED_SQL}) l
JOIN ({SA_TREATMENT_DECODED_SQL}) r ON l.TREATMT = r.TREATMT
WHERE l.TREATMT = 'Yes'
GROUP BY l.TREATGRPTHRPY"""

# Keys are shared by position in the staged table, so the join on CASEID is
# the same as reading both entities from one staged row.
SA_TREATMENT_BY_STATE_SQL = """
SELECT replace(replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D'), '_5', 'N')
         AS state,
       CAST(COUNT(*) AS BIGINT) AS facilities
FROM sa_responses
WHERE casei_3 IS NOT NULL AND wave_year BETWEEN 2014 AND 2018 AND t_2eat_1t = 1
GROUP BY 1"""

OWNERSHIP_LABELS_SQL = f"""
SELECT 'MH' AS survey, OWNERSHP AS ownershp,
       CASE OWNERSHP WHEN 1 THEN 'Private for-profit' WHEN 2 THEN 'Private non-profit'
            WHEN 3 THEN 'Public agency' ELSE OWNERSHP::VARCHAR END AS label,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM ({MH_INFORMATION_DECODED_SQL}) GROUP BY OWNERSHP
UNION ALL
SELECT 'SA', OWNERSHP,
       CASE OWNERSHP WHEN 1 THEN 'Private for-profit' WHEN 2 THEN 'Private non-profit'
            WHEN 3 THEN 'State government' WHEN 4 THEN 'Local government'
            WHEN 5 THEN 'Tribal government' WHEN 6 THEN 'Federal government'
            ELSE OWNERSHP::VARCHAR END,
       CAST(COUNT(*) AS BIGINT)
FROM ({SA_INFORMATION_DECODED_SQL}) GROUP BY OWNERSHP"""

OWNERSHIP_BY_STATE_BOTH_SURVEYS_SQL = f"""
SELECT state, ownershp, CAST(SUM(mh) AS BIGINT) AS mh_rows, CAST(SUM(sa) AS BIGINT) AS sa_rows
FROM (
  SELECT upper(trim(LST, ' ')) AS state, OWNERSHP AS ownershp, 1 AS mh, 0 AS sa
  FROM ({MH_INFORMATION_DECODED_SQL})
  UNION ALL
  SELECT replace(replace(replace(replace(STATE, '_1', 'M'), '_2', 'R'), '_3', 'D'), '_5', 'N'),
         OWNERSHP, 0, 1
  FROM ({SA_INFORMATION_DECODED_SQL})
)
GROUP BY state, ownershp"""

TREATMENT_FACILITIES_BY_STATE_SQL = f"""
SELECT state, wave_year, CAST(SUM(mh) AS BIGINT) AS mh_facilities,
       CAST(SUM(sa) AS BIGINT) AS sa_facilities
FROM (
  SELECT upper(trim(lst, ' ')) AS state, wave_year, 1 AS mh, 0 AS sa
  FROM (SELECT DISTINCT caseid, wave_year, lst, treatmt FROM mh_responses) WHERE treatmt = 1
  UNION ALL
  SELECT CASE WHEN wave_year = 2017
              THEN replace(replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D'),
                           '_5', 'N')
              ELSE replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D') END,
         wave_year, 0, 1
  FROM ({UPSERT_SA_CORRECTIONS_SQL}) WHERE treatmt = 1
)
GROUP BY state, wave_year"""

FACILITY_COUNTS_BY_STATE_AND_WAVE_SQL = f"""
WITH fac AS (
  SELECT 'MH' AS survey, upper(trim(lst, ' ')) AS state, wave_year
  FROM (SELECT DISTINCT caseid, wave_year, lst FROM mh_responses)
  UNION ALL
  SELECT 'SA',
         CASE WHEN wave_year = 2017
              THEN replace(replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D'),
                           '_5', 'N')
              ELSE replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D') END,
         wave_year
  FROM ({UPSERT_SA_CORRECTIONS_SQL})
), counts AS (
  SELECT survey, state, wave_year, CAST(COUNT(*) AS BIGINT) AS facilities
  FROM fac GROUP BY survey, state, wave_year
)
SELECT survey, state, wave_year, facilities,
       LAG(wave_year) OVER (PARTITION BY survey, state ORDER BY wave_year) AS previous_wave,
       facilities - LAG(facilities) OVER (PARTITION BY survey, state ORDER BY wave_year)
         AS change
FROM counts"""
