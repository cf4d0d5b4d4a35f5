"""Profiles of the staged survey answers: codes, repeats, states, prevalence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.functions import repair_sa_text, row_key
from wavelake.operators import one_per_key, unpivot_codes
from wavelake.plans.entities import canonical_sa, mh_responses
from wavelake.plans.upserts import UPSERT_SA_CORRECTIONS_SQL as _SA_LATEST_SQL
from wavelake.plans.upserts import sa_canonical_rows, sa_current
from wavelake.sources.tables import read_table
from wavelake.surveys import (
    MH_ANSWERS, MH_NON_SERVICES, SA_ANSWERS, SA_NON_SERVICES, SA_SOURCE_ID_RAW,
)


def sa_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered SA staging rows."""
    return read_table(spark, data_dir, "sa_responses")


def code_profile(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Rows per survey, wave, answer column and code (NULL is a code).

    Each row is unpivoted into one row per answer and counted; the count is
    combined map-side right after the unpivot, so the shuffle carries only
    (wave, column, code) partial counts, whatever the table size.
    """
    mh_codes = unpivot_codes(mh, ["wave_year"], MH_ANSWERS).withColumn("survey", F.lit("MH"))
    sa_codes = unpivot_codes(canonical_sa(sa), ["wave_year"], SA_ANSWERS) \
        .withColumn("survey", F.lit("SA"))
    return mh_codes.unionByName(sa_codes).groupBy("survey", "wave_year", "column_name", "code") \
        .agg(F.count(F.lit(1)).alias("rows"))


def answer_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per survey, wave, answer column and code, NULL and non-answers included."""
    return code_profile(mh_responses(spark, data_dir), sa_responses(spark, data_dir))


def repeated_ids(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Source ids occurring more than once in a survey wave, with the number of
    distinct contents among the copies (state and answers; NULLs equal).

    Contents are compared by an md5 of their values, which keeps the shuffle
    narrow. The count of distinct contents per id is planned as one shuffle
    on the id: (id, content) pairs are deduplicated map-side first, so the
    copies of a hot id shrink to a few rows per task before they move.
    """
    mh_content = ["lst", *MH_ANSWERS]
    sa_content = [c for c in sa.columns
                  if c not in (SA_SOURCE_ID_RAW, "wave_year", "source_file", "loaded_at")]
    rows = mh.select(F.lit("MH").alias("survey"), "wave_year",
                     F.col("caseid").alias("source_id"),
                     row_key(mh, "content", mh_content).alias("_content")).unionByName(
        sa.select(F.lit("SA").alias("survey"), "wave_year",
                  F.col(SA_SOURCE_ID_RAW).alias("source_id"),
                  row_key(sa, "content", sa_content).alias("_content")))
    per_id = rows.where(F.col("source_id").isNotNull()).groupBy(
        "survey", "wave_year", "source_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_content").alias("versions"))
    return per_id.where(F.col("rows") >= 2)


def duplicate_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source ids repeated within a wave, with the number of distinct contents."""
    return repeated_ids(mh_responses(spark, data_dir), sa_responses(spark, data_dir))


def state_spellings(sa: DataFrame) -> DataFrame:
    """Rows per wave and delivered state, with the damage undone."""
    return sa.groupBy("wave_year", "state").agg(F.count(F.lit(1)).alias("rows")).select(
        "wave_year", "state", repair_sa_text("state", "wave_year").alias("state_repaired"), "rows")


def repair_sa_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered SA state spellings per wave with the letter damage undone."""
    return state_spellings(sa_responses(spark, data_dir))


def distinct_facilities_estimate(mh: DataFrame, sa: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per survey, wave and state.

    The sketches merge map-side, so the cost is one pass and a tiny shuffle
    however large the waves; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    ids = mh.select(F.lit("MH").alias("survey"), "wave_year", F.col("lst").alias("state"),
                    F.col("caseid").alias("_id")).unionByName(
        sa.select(F.lit("SA").alias("survey"), "wave_year", "state",
                  F.col(SA_SOURCE_ID_RAW).alias("_id")))
    return ids.groupBy("survey", "wave_year", "state").agg(
        F.approx_count_distinct("_id", rsd).alias("facilities"))


def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct facilities per survey, wave and state (within 1% typical error)."""
    return distinct_facilities_estimate(mh_responses(spark, data_dir),
                                        sa_responses(spark, data_dir))


MH_SERVICES_ANSWERS = tuple(c for c in MH_ANSWERS if c not in MH_NON_SERVICES)
SA_SERVICES_ANSWERS = tuple(c for c in SA_ANSWERS if c not in SA_NON_SERVICES)


def prevalence(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Share of facilities offering each service, per survey and wave.

    Facilities: one MH row per source id, and the latest SA row per wave and
    source id. answered counts codes 0 and 1; offering counts code 1.
    """
    mh_fac = one_per_key(mh.select("caseid", "wave_year", *MH_SERVICES_ANSWERS), "caseid")
    sa_fac = sa_current(sa_canonical_rows(sa))
    out = service_shares(mh_fac, ["wave_year"], MH_SERVICES_ANSWERS).withColumn("survey", F.lit("MH")).unionByName(
        service_shares(sa_fac, ["wave_year"], SA_SERVICES_ANSWERS).withColumn("survey", F.lit("SA")))
    return out.select("survey", "wave_year", "service", "answered", "offering", "share")


def service_prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of facilities offering each service, per survey and wave."""
    return prevalence(mh_responses(spark, data_dir), sa_responses(spark, data_dir))


def service_shares(facilities: DataFrame, keys: list[str], services: list[str]) -> DataFrame:
    """answered, offering and share per key and service. Facilities are counted
    by service within each key first; only the few counts become rows."""
    counted = facilities.groupBy(*keys).agg(F.array(*[
        F.struct(F.lit(s).alias("service"), F.count(F.when(F.col(s).isin(0, 1), 1)).alias("answered"),
                 F.count(F.when(F.col(s) == 1, 1)).alias("offering")) for s in services]).alias("_counts"))
    return counted.select(*keys, F.inline("_counts")).withColumn(
        "share", F.when(F.col("answered") > 0, F.col("offering") / F.col("answered")))


def prevalence_by_state(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Share of facilities offering each service per survey, wave and state.

    One MH row per source id and the latest SA row per wave and source id.
    States are trimmed, in upper case and repaired; NULL is a group. Only codes
    0 and 1 are answers.
    """
    mh_fac = one_per_key(mh.select("caseid", "wave_year", "lst", *MH_SERVICES_ANSWERS), "caseid") \
        .withColumn("state", F.upper(F.trim("lst")))
    sa_fac = sa_current(sa_canonical_rows(sa))
    sa_fac = sa_fac.withColumn("state", repair_sa_text("state", "wave_year"))
    keys = ["wave_year", "state"]
    both = service_shares(mh_fac, keys, MH_SERVICES_ANSWERS).withColumn("survey", F.lit("MH")).unionByName(
        service_shares(sa_fac, keys, SA_SERVICES_ANSWERS).withColumn("survey", F.lit("SA")))
    return both.select("survey", "wave_year", "state", "service", "answered", "offering", "share")


def service_prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How service shares differ between states, wave by wave."""
    return prevalence_by_state(mh_responses(spark, data_dir), sa_responses(spark, data_dir))


def prevalence_by_facility_type(mh: DataFrame) -> DataFrame:
    """Share of MH facilities offering each service, per wave and facility type.

    One row per MH source id; a facility type code (NULL and non-answer codes
    included) is a group of its own.
    """
    fac = one_per_key(mh.select("caseid", "wave_year", "facilitytype", *MH_SERVICES_ANSWERS),
                      "caseid")
    return service_shares(fac, ["wave_year", "facilitytype"], MH_SERVICES_ANSWERS)


def ownership_shares(mh: DataFrame) -> DataFrame:
    """Facilities per wave, state and ownership code, and their share of the
    state's facilities in that wave.

    One row per MH source id; states are trimmed and upper-cased. The share
    is a window over the aggregated rows, whose partitions hold one row per
    ownership code, so no partition grows with the data.
    """
    fac = one_per_key(mh.select("caseid", "wave_year", "lst", "ownershp"), "caseid")
    counts = fac.groupBy("wave_year", F.upper(F.trim("lst")).alias("state"), "ownershp").agg(
        F.count(F.lit(1)).alias("facilities"))
    state_total = F.sum("facilities").over(Window.partitionBy("wave_year", "state"))
    return counts.withColumn("share", F.col("facilities") / state_total)


def mh_ownership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ownership mix of MH facilities shifts per state across waves."""
    return ownership_shares(mh_responses(spark, data_dir))


def mh_service_prevalence_by_facility_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How service shares differ between MH facility types, wave by wave."""
    return prevalence_by_facility_type(mh_responses(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_UNPIVOT = "(SELECT wave_year, {cols} FROM {src}) UNPIVOT INCLUDE NULLS " \
           "(code FOR column_name IN ({cols}))"
_SA_CANONICAL = """(
  SELECT wave_year,
         CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS ownershp,
         ctypehi2, ctype1, otp, t_2eat_1t AS treatmt, s_2vc71 AS srvc71, ctypehi1,
         ctype_2c1 AS ctyperc1, s_2vc85 AS srvc85,
         CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END AS signlang,
         ctype_1l AS ctypeml, CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS lang16,
         s_2vc108 AS srvc108, s_2vc113 AS srvc113
  FROM sa_responses)"""

ANSWER_CODE_PROFILE_SQL = f"""
SELECT 'MH' AS survey, wave_year, column_name, code, CAST(COUNT(*) AS BIGINT) AS rows
FROM {_UNPIVOT.format(cols=', '.join(MH_ANSWERS), src='mh_responses')}
GROUP BY ALL
UNION ALL
SELECT 'SA', wave_year, column_name, code, CAST(COUNT(*) AS BIGINT)
FROM {_UNPIVOT.format(cols=', '.join(SA_ANSWERS), src=_SA_CANONICAL)}
GROUP BY ALL"""

DUPLICATE_SOURCE_IDS_SQL = f"""
SELECT 'MH' AS survey, wave_year, caseid AS source_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT ROW(lst, {', '.join(MH_ANSWERS)})) AS BIGINT) AS versions
FROM mh_responses WHERE caseid IS NOT NULL
GROUP BY wave_year, caseid HAVING COUNT(*) >= 2
UNION ALL
SELECT 'SA', wave_year, casei_3, CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(DISTINCT ROW(state, owne_2shp, ow_5e_2shp, ctypehi2, ctype1, otp, t_2eat_1t,
            s_2vc71, ctypehi1, ctype_2c1, s_2vc85, signlang, sig_5la_5g, ctype_1l, lang16,
            la_5g16, s_2vc108, s_2vc113)) AS BIGINT)
FROM sa_responses WHERE casei_3 IS NOT NULL
GROUP BY wave_year, casei_3 HAVING COUNT(*) >= 2"""

REPAIR_SA_STATE_CODES_SQL = """
SELECT wave_year, state,
       CASE WHEN wave_year = 2017
            THEN replace(replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D'), '_5', 'N')
            ELSE replace(replace(replace(state, '_1', 'M'), '_2', 'R'), '_3', 'D') END
         AS state_repaired,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM sa_responses GROUP BY wave_year, state"""

SERVICE_PREVALENCE_BY_YEAR_SQL = f"""
WITH mh AS (
  SELECT DISTINCT caseid, wave_year, {', '.join(MH_SERVICES_ANSWERS)} FROM mh_responses
), sa AS ({_SA_LATEST_SQL}),
codes AS (
  SELECT 'MH' AS survey, wave_year, service, code
  FROM (SELECT wave_year, {', '.join(MH_SERVICES_ANSWERS)} FROM mh)
       UNPIVOT INCLUDE NULLS (code FOR service IN ({', '.join(MH_SERVICES_ANSWERS)}))
  UNION ALL
  SELECT 'SA', wave_year, service, code
  FROM (SELECT wave_year, {', '.join(SA_SERVICES_ANSWERS)} FROM sa)
       UNPIVOT INCLUDE NULLS (code FOR service IN ({', '.join(SA_SERVICES_ANSWERS)}))
)
SELECT survey, wave_year, service,
       CAST(SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) AS BIGINT) AS answered,
       CAST(SUM(CASE WHEN code = 1 THEN 1 ELSE 0 END) AS BIGINT) AS offering,
       CASE WHEN SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) > 0
            THEN SUM(CASE WHEN code = 1 THEN 1 ELSE 0 END)::DOUBLE
                 / SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) END AS share
FROM codes GROUP BY survey, wave_year, service"""

MH_SERVICE_PREVALENCE_BY_FACILITY_TYPE_SQL = f"""
WITH mh AS (
  SELECT DISTINCT caseid, wave_year, facilitytype, {', '.join(MH_SERVICES_ANSWERS)}
  FROM mh_responses
), codes AS (
  SELECT wave_year, facilitytype, service, code
  FROM (SELECT wave_year, facilitytype, {', '.join(MH_SERVICES_ANSWERS)} FROM mh)
       UNPIVOT INCLUDE NULLS (code FOR service IN ({', '.join(MH_SERVICES_ANSWERS)}))
)
SELECT wave_year, facilitytype, service,
       CAST(SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) AS BIGINT) AS answered,
       CAST(SUM(CASE WHEN code = 1 THEN 1 ELSE 0 END) AS BIGINT) AS offering,
       CASE WHEN SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) > 0
            THEN SUM(CASE WHEN code = 1 THEN 1 ELSE 0 END)::DOUBLE
                 / SUM(CASE WHEN code IN (0, 1) THEN 1 ELSE 0 END) END AS share
FROM codes GROUP BY wave_year, facilitytype, service"""

MH_OWNERSHIP_TREND_SQL = """
WITH counts AS (
  SELECT wave_year, upper(trim(lst, ' ')) AS state, ownershp, CAST(COUNT(*) AS BIGINT) AS facilities
  FROM (SELECT DISTINCT caseid, wave_year, lst, ownershp FROM mh_responses)
  GROUP BY 1, 2, 3
)
SELECT wave_year, state, ownershp, facilities,
       facilities / SUM(facilities) OVER (PARTITION BY wave_year, state) AS share
FROM counts"""
