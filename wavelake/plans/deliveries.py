"""Brings the facility tables up to date with delivered wave files.

A facility is a wave year and a source id. What is staged and what was delivered
since meet in one aggregate per survey, which picks the latest row of either
kind, so a facility with very many rows costs no more than its rows. The tables
are always built from the whole input: corrected and withdrawn deliveries take
effect, and a stopped run is simply repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.plans.entities import mh_responses
from wavelake.plans.loading import (
    LOAD_MH_WAVE_FILES_SQL, LOAD_SA_WAVE_FILES_SQL, load_wave_files, wave_lines,
)
from wavelake.plans.upserts import UPSERT_MH_WAVES_SQL, UPSERT_SA_CORRECTIONS_SQL, sa_canonical_rows
from wavelake.session import small_reads
from wavelake.sources import wave_files as wf
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import MH_ANSWERS, SA_ANSWERS

NAMESPACE = "merged"


def merge_deliveries(stored: DataFrame, delivered: DataFrame, answers: Sequence[str]) -> DataFrame:
    """One row per facility: its current state and answers, and what the delivery did to it.

    Both inputs have wave_year, source_id, state and the answers; ``stored`` also
    has loaded_at, ``delivered`` file_name and line_no. The latest stored row
    counts (of tied ones the greatest) and the last delivered line. ``change`` is
    added, changed, unchanged, or kept where nothing was delivered; spaces around
    the state make no change.
    """
    content = F.struct("state", *answers)
    place = {"stored": ("loaded_at",), "delivered": ("file_name", "line_no")}
    rows = [df.where("source_id is not null").select(
        "wave_year", F.col("source_id").cast("bigint").alias("source_id"),
        F.struct(*place[name], content.alias("content")).alias(name)) for name, df in
        (("stored", stored), ("delivered", delivered))]
    both = rows[0].unionByName(rows[1], allowMissingColumns=True).groupBy("wave_year", "source_id").agg(
        F.max("stored").alias("stored"), F.max("delivered").alias("delivered"))
    same = F.trim("stored.content.state").eqNullSafe(F.trim("delivered.content.state"))
    for answer in answers:
        same &= F.col(f"stored.content.{answer}").eqNullSafe(F.col(f"delivered.content.{answer}"))
    change = F.when(F.col("stored").isNull(), "added").when(F.col("delivered").isNull(), "kept").when(
        same, "unchanged").otherwise("changed")
    return both.select("wave_year", "source_id", F.coalesce("delivered.content", "stored.content").alias("now"),
                       change.alias("change"), "stored.loaded_at", "delivered.file_name", "delivered.line_no").select(
        "wave_year", "source_id", "now.*", "change", "loaded_at", "file_name", "line_no")


def delivery_report(facilities: DataFrame, survey: str) -> DataFrame:
    """Per wave: facilities stored before, added, changed and delivered unchanged, and all of them now."""
    change = F.col("change")
    return facilities.groupBy("wave_year").agg(
        F.count_if(change != "added").alias("stored"), *[F.count_if(change == name).alias(name) for name in ("added", "changed", "unchanged")],
        F.count(F.lit(1)).alias("facilities")).select(F.lit(survey).alias("survey"), "*")


def merge_wave_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one current facility table per survey from staged rows and delivered files; report what each wave gained.

    Lines with a wrong field count, and rows and lines without a source id, are
    stored beside the tables.
    """
    wh, lines = Warehouse.for_input(spark, data_dir), wave_lines(spark, data_dir)
    mh = mh_responses(spark, data_dir).withColumnsRenamed({"caseid": "source_id", "lst": "state"})
    sa = sa_canonical_rows(read_table(spark, data_dir, "sa_responses")).withColumnRenamed("casei_3", "source_id")
    reports = []
    for layout, stored, answers in ((wf.MH_LAYOUT, mh, MH_ANSWERS), (wf.SA_LAYOUT, sa, SA_ANSWERS)):
        survey = layout.survey
        delivered = load_wave_files(wh, lines, layout).withColumnsRenamed({"caseid": "source_id", "lst": "state"})
        for name, rows in (("rows", stored), ("lines", delivered)):
            wh.save(rows.where("source_id is null"), NAMESPACE, f"{survey}_{name}_without_id")
        with small_reads(spark):
            merged = wh.save(merge_deliveries(stored, delivered, answers), NAMESPACE, f"{survey}_facilities",
                             partition_by=["wave_year"])
        reports.append(delivery_report(merged, survey.upper()))
    return reports[0].unionByName(reports[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------


def _report_sql(survey: str, stored: str, delivered: str, key: str, line_key: str, state: str, answers: Sequence[str]) -> str:
    same = " AND ".join([f"trim(s.{state}) IS NOT DISTINCT FROM trim(d.{state})",
                         *[f"s.{a} IS NOT DISTINCT FROM d.{a}" for a in answers]])
    return f"""
SELECT '{survey}' AS survey, coalesce(s.wave_year, d.wave_year) AS wave_year, COUNT(s.{key}) AS stored,
       COUNT(*) FILTER (WHERE s.{key} IS NULL) AS added,
       COUNT(*) FILTER (WHERE s.{key} IS NOT NULL AND d.{line_key} IS NOT NULL AND NOT ({same})) AS changed,
       COUNT(*) FILTER (WHERE s.{key} IS NOT NULL AND d.{line_key} IS NOT NULL AND {same}) AS unchanged,
       COUNT(*) AS facilities
FROM ({stored}) s FULL JOIN (
  SELECT * FROM ({delivered}) WHERE {line_key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wave_year, {line_key} ORDER BY file_name DESC, line_no DESC) = 1) d
  ON s.wave_year = d.wave_year AND s.{key} = d.{line_key}
GROUP BY 2"""


MERGE_WAVE_DELIVERIES_SQL = "\nUNION ALL\n".join((
    _report_sql("MH", UPSERT_MH_WAVES_SQL, LOAD_MH_WAVE_FILES_SQL, "caseid", "caseid", "lst", MH_ANSWERS),
    _report_sql("SA", UPSERT_SA_CORRECTIONS_SQL, LOAD_SA_WAVE_FILES_SQL, "casei_3", "source_id", "state", SA_ANSWERS)))
