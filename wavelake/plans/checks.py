"""Data-quality checks on staged, modelled and decoded survey tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import packed_key
from wavelake.operators import key_report, orphan_counts, unmatched_values
from wavelake.plans.entities import (
    MH_INFORMATION_SQL, MH_SERVICES_SQL, MH_TREATMENT_SQL, SA_INFORMATION_SQL, SA_SERVICES_SQL,
    SA_TREATMENT_SQL, mh_responses, model_mh, model_sa, sa_unkeyed,
)
from wavelake.plans.jobs import MODELLED, ensure_decoded
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import ENTITIES, MH_ENTITIES, SA_ENTITIES, SA_SOURCE_ID_RAW, Entity

# Child -> parent directions of the SA foreign-key check (information to
# treatment is not among them).
SA_FK_DIRECTIONS = (
    ("treatment", "information"),
    ("information", "services"),
    ("services", "information"),
    ("treatment", "services"),
    ("services", "treatment"),
)


def staging_key_report(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """Rows against distinct source ids per survey and wave year."""
    ids = mh.select(F.lit("MH").alias("survey"), "wave_year", F.col("caseid").alias("_id")) \
        .unionByName(sa.select(F.lit("SA").alias("survey"), "wave_year",
                               F.col(SA_SOURCE_ID_RAW).alias("_id")))
    return key_report(ids, "_id", by=["survey", "wave_year"]).select(
        "survey", "wave_year", "rows", F.col("distinct_keys").alias("distinct_ids"),
        F.col("null_keys").alias("null_ids"), "passed")


def check_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against distinct and NULL source ids per survey and wave."""
    return staging_key_report(mh_responses(spark, data_dir),
                              read_table(spark, data_dir, "sa_responses"))


def stored_keys(spark: SparkSession, data_dir: str, entities: Sequence[Entity]) -> dict[str, DataFrame]:
    """The packed keys in the stored tables of the entities, named ``<entity>_modelled``
    and ``<entity>_decoded``; missing and outdated tables are made first."""
    wh, out = Warehouse.for_input(spark, data_dir), {}
    ensure_decoded(spark, data_dir, entities)
    for e in entities:
        for name in (f"{e.table}_modelled", f"{e.table}_decoded"):
            out[name] = wh.table(MODELLED[e.survey], name).select(packed_key("CASEID").alias("CASEID"))
    return out


def modelled_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key check on CASEID, one row per named table."""
    parts = [key_report(df, "CASEID").select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_modelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key check on CASEID of the six modelled and six decoded tables, as stored."""
    return modelled_key_report(stored_keys(spark, data_dir, MH_ENTITIES + SA_ENTITIES))


def sa_foreign_key_report(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """CASEID orphans between the SA entities, per layer and direction.

    ``layers`` maps a layer name to {'information': df, 'treatment': df,
    'services': df}. Each layer takes a single aggregate over all keys.
    """
    out = None
    for layer, tables in layers.items():
        counts = orphan_counts(tables, "CASEID", SA_FK_DIRECTIONS).select(
            F.lit(layer).alias("layer"), "child_table", "parent_table", "orphans")
        out = counts if out is None else out.unionByName(counts)
    return out


def check_sa_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """CASEID orphans between the stored SA entities, five directions, modelled and decoded."""
    keys = stored_keys(spark, data_dir, SA_ENTITIES)
    return sa_foreign_key_report({layer: {e.name: keys[f"{e.table}_{layer}"] for e in SA_ENTITIES}
                                  for layer in ("modelled", "decoded")})


def check_treatment_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA treatment rows whose TREATMT is NULL or never occurs in MH treatment."""
    sa = model_sa(sa_unkeyed(spark, data_dir), ENTITIES["sa_treatment"])
    mh = model_mh(mh_responses(spark, data_dir), ENTITIES["mh_treatment"])
    return unmatched_values(sa, "TREATMT", mh, "TREATMT").agg(
        F.count(F.lit(1)).alias("unmatched"))


def check_ownership_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA information rows whose OWNERSHP is NULL."""
    sa = model_sa(sa_unkeyed(spark, data_dir), ENTITIES["sa_information"])
    return sa.where(F.col("OWNERSHP").isNull()).agg(F.count(F.lit(1)).alias("null_ownership"))


def check_ownership_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """SA ownership codes (NULL included) that no MH row carries, with row counts."""
    sa = model_sa(sa_unkeyed(spark, data_dir), ENTITIES["sa_information"])
    mh = model_mh(mh_responses(spark, data_dir), ENTITIES["mh_information"])
    per_code = sa.groupBy(F.col("OWNERSHP").alias("ownershp")).agg(
        F.count(F.lit(1)).alias("rows"))
    return unmatched_values(per_code, "ownershp", mh, "OWNERSHP")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

CHECK_STAGING_KEYS_SQL = """
SELECT 'MH' AS survey, wave_year, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT caseid) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) - COUNT(caseid) AS BIGINT) AS null_ids,
       COUNT(*) = COUNT(DISTINCT caseid) AND COUNT(*) = COUNT(caseid) AS passed
FROM mh_responses GROUP BY wave_year
UNION ALL
SELECT 'SA', wave_year, CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT casei_3) AS BIGINT),
       CAST(COUNT(*) - COUNT(casei_3) AS BIGINT),
       COUNT(*) = COUNT(DISTINCT casei_3) AND COUNT(*) = COUNT(casei_3)
FROM sa_responses GROUP BY wave_year"""

CHECK_TREATMENT_CODE_COVERAGE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS unmatched
FROM ({SA_TREATMENT_SQL}) s
WHERE s.TREATMT IS NULL
   OR s.TREATMT NOT IN (SELECT TREATMT FROM ({MH_TREATMENT_SQL}) WHERE TREATMT IS NOT NULL)"""

CHECK_OWNERSHIP_NULL_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS null_ownership FROM ({SA_INFORMATION_SQL}) s
WHERE s.OWNERSHP IS NULL"""

CHECK_OWNERSHIP_CODE_COVERAGE_SQL = f"""
SELECT s.OWNERSHP AS ownershp, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({SA_INFORMATION_SQL}) s
WHERE s.OWNERSHP IS NULL
   OR s.OWNERSHP NOT IN (
     SELECT ownershp FROM mh_responses
     WHERE wave_year BETWEEN 2014 AND 2018 AND caseid IS NOT NULL AND ownershp IS NOT NULL)
GROUP BY s.OWNERSHP"""

# With correct keys every table passes: as many distinct keys as rows, no NULL
# key. Row counts come from the entity SQL.
_ENTITY_SQL = (
    ("mh_information", MH_INFORMATION_SQL), ("mh_treatment", MH_TREATMENT_SQL),
    ("mh_services", MH_SERVICES_SQL), ("sa_information", SA_INFORMATION_SQL),
    ("sa_treatment", SA_TREATMENT_SQL), ("sa_services", SA_SERVICES_SQL),
)
CHECK_MODELLED_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}_{layer}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(*) AS BIGINT) AS distinct_keys, CAST(0 AS BIGINT) AS null_keys, "
    f"TRUE AS passed FROM ({sql})"
    for name, sql in _ENTITY_SQL for layer in ("modelled", "decoded"))

# With keys shared by all three SA entities there is no orphan anywhere.
CHECK_SA_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{child}' AS child_table, '{parent}' AS parent_table, "
    f"CAST(0 AS BIGINT) AS orphans"
    for layer in ("modelled", "decoded") for child, parent in SA_FK_DIRECTIONS)
