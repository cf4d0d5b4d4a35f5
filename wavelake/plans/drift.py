"""Finds delivered answer columns that look shifted or swapped against the stored wave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.plans.entities import mh_responses
from wavelake.plans.loading import LOAD_MH_WAVE_FILES_SQL, LOAD_SA_WAVE_FILES_SQL, load_wave_files, wave_lines
from wavelake.plans.upserts import sa_canonical_rows
from wavelake.sources import wave_files as wf
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import MH_ANSWERS, SA_ANSWERS

TRUST = 2.0
"""A column looks like another if that is closer by this many times 1 / sqrt(rows)."""


def code_shares(rows: DataFrame, by: str, answers: Sequence[str], size: str) -> DataFrame:
    """Share of each code (NULL is one) in each answer column, per ``by``; ``size`` names the number of rows.

    Codes are counted map-side; only the counts are shuffled.
    """
    long = rows.select(by, F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.coalesce(F.col(a).cast("string"), F.lit("")).alias("code")) for a in answers])))
    counts = long.groupBy(by, "column_name", "code").agg(F.count(F.lit(1)).alias("n"))
    total = rows.groupBy(by).agg(F.count(F.lit(1)).alias(size))
    return counts.join(total, by).select(by, "column_name", "code", (F.col("n") / F.col(size)).alias("share"), size)


def answer_drift(delivered: DataFrame, stored: DataFrame, answers: Sequence[str]) -> DataFrame:
    """Per delivered file and answer column: its distance to the stored column, and the column it looks like instead.

    The distance is half the sum of the differences between the shares of all
    codes, which is 1 less what both have in common, so only codes that both
    have are joined.
    """
    files = code_shares(delivered, "file_name", answers, "delivered_rows")
    files = files.withColumn("wave_year", F.element_at(F.split("file_name", "/"), 2).try_cast("int"))
    waves = code_shares(stored, "wave_year", answers, "stored_rows").select(
        "wave_year", F.col("column_name").alias("other"), "code", F.col("share").alias("usual"))
    sizes = stored.groupBy("wave_year").agg(F.count(F.lit(1)).alias("stored_rows"))
    shared = files.join(waves, ["wave_year", "code"]).groupBy("file_name", "column_name", "other").agg(
        F.sum(F.least("share", "usual")).alias("common"))
    found = shared.groupBy("file_name", "column_name").agg(F.collect_list(F.struct(
        F.round(1 - F.col("common"), 6).alias("distance"), "other")).alias("others"))
    own = F.filter("others", lambda o: o["other"] == F.col("column_name"))
    columns = files.select("file_name", "wave_year", "column_name", "delivered_rows").distinct()
    compared = columns.join(sizes, "wave_year", "left").join(found, ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "delivered_rows", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "others",
        F.when(F.col("stored_rows") > 0, F.coalesce(F.try_element_at(own, F.lit(1))["distance"], F.lit(1.0))).alias("distance"))
    closer = F.filter("others", lambda o: (o["other"] != F.col("column_name")) & (
        F.col("distance") - o["distance"] > F.lit(TRUST) / F.sqrt("delivered_rows")))
    return compared.select("file_name", "column_name", "delivered_rows", "stored_rows", "distance",
                           F.array_min(closer)["other"].alias("looks_like"))


def delivered_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivered wave file and compare its answers with the stored ones of its wave."""
    wh, lines, parts = Warehouse.for_input(spark, data_dir), wave_lines(spark, data_dir), []
    stored = {"mh": mh_responses(spark, data_dir), "sa": sa_canonical_rows(read_table(spark, data_dir, "sa_responses"))}
    for layout, answers in ((wf.MH_LAYOUT, MH_ANSWERS), (wf.SA_LAYOUT, SA_ANSWERS)):
        parts.append(answer_drift(load_wave_files(wh, lines, layout), stored[layout.survey], answers))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the differences themselves, over all codes of either side.
# ---------------------------------------------------------------------------

_SA_ROWS = """SELECT wave_year, CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS ownershp,
  ctypehi2, ctype1, otp, t_2eat_1t AS treatmt, s_2vc71 AS srvc71, ctypehi1, ctype_2c1 AS ctyperc1, s_2vc85 AS srvc85,
  CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END AS signlang, ctype_1l AS ctypeml,
  CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS lang16, s_2vc108 AS srvc108, s_2vc113 AS srvc113 FROM sa_responses"""


def _drift_sql(lines: str, rows: str, answers: Sequence[str]) -> str:
    names = f"unnest([{', '.join(f"'{a}'" for a in answers)}]) AS name"

    def shares(source: str, by: str) -> str:
        return f"""SELECT {by}, name, code, n / SUM(n) OVER (PARTITION BY {by}, name) AS share FROM (
          SELECT {by}, name, coalesce(answer::VARCHAR, '') AS code, COUNT(*) AS n
          FROM ({source}) UNPIVOT INCLUDE NULLS (answer FOR name IN ({', '.join(answers)})) GROUP BY 1, 2, 3)"""
    return f"""SELECT * FROM (
WITH files AS (SELECT *, {names} FROM (SELECT file_name, wave_year, COUNT(*) AS n FROM ({lines}) GROUP BY file_name, wave_year)),
waves AS (SELECT *, {names} FROM (SELECT wave_year, COUNT(*) AS n FROM ({rows}) GROUP BY wave_year)),
delivered AS ({shares(lines, 'file_name')}), usual AS ({shares(rows, 'wave_year')}),
codes AS (SELECT code FROM delivered UNION SELECT code FROM usual),
distances AS (
  SELECT f.file_name, f.name, f.n, w.name AS other, round(SUM(abs(coalesce(x.share, 0) - coalesce(y.share, 0))) / 2, 6) AS distance
  FROM files f JOIN waves w USING (wave_year) CROSS JOIN codes c
  LEFT JOIN delivered x ON x.file_name = f.file_name AND x.name = f.name AND x.code = c.code
  LEFT JOIN usual y ON y.wave_year = f.wave_year AND y.name = w.name AND y.code = c.code
  GROUP BY f.file_name, f.name, f.n, w.name),
closer AS (
  SELECT d.file_name, d.name, arg_min(o.other, (o.distance, o.other)) AS looks_like
  FROM distances d JOIN distances o ON o.file_name = d.file_name AND o.name = d.name AND o.other <> d.name
  WHERE d.other = d.name AND d.distance - o.distance > {TRUST} / sqrt(d.n) GROUP BY d.file_name, d.name)
SELECT f.file_name, f.name AS column_name, f.n AS delivered_rows, coalesce(w.n, 0) AS stored_rows, d.distance, c.looks_like
FROM files f LEFT JOIN waves w USING (wave_year, name)
LEFT JOIN distances d ON d.file_name = f.file_name AND d.name = f.name AND d.other = f.name
LEFT JOIN closer c ON c.file_name = f.file_name AND c.name = f.name)"""


DELIVERED_ANSWER_DRIFT_SQL = "\nUNION ALL\n".join((
    _drift_sql(LOAD_MH_WAVE_FILES_SQL, "SELECT * FROM mh_responses", MH_ANSWERS),
    _drift_sql(LOAD_SA_WAVE_FILES_SQL, _SA_ROWS, SA_ANSWERS)))
