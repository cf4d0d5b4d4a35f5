"""Comparable facilities: missing answers filled, waves weighted alike, and the history of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.operators.neighbours import fill_from_neighbours
from wavelake.plans.entities import mh_responses
from wavelake.plans.facilities import (
    BUILD_FACILITY_PANEL_SQL, NAMESPACE, build_facility_panel, facility_panel, mh_answers, sa_answers,
)
from wavelake.plans.profiles import MH_SERVICES_ANSWERS, SA_SERVICES_ANSWERS, sa_responses
from wavelake.plans.upserts import SA_NAMESPACE, sa_canonical_rows
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import SA_ANSWERS, SA_SOURCE_ID_RAW

SERVICES = {"MH": sorted(MH_SERVICES_ANSWERS), "SA": sorted(SA_SERVICES_ANSWERS)}


def panel_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility panel of the delivered tables, as a lazy plan."""
    return facility_panel(mh_responses(spark, data_dir), sa_responses(spark, data_dir))


# ---------------------------------------------------------------------------
# Missing answers
# ---------------------------------------------------------------------------


def complete_answers(answers: DataFrame, survey: str) -> DataFrame:
    """One survey's facilities with missing service answers taken from a similar facility.

    ``answers`` has a facility's wave_year, source_id, state and ownership, and
    1, 0 or NULL for each service. Which were NULL is kept as bits of one number.

    The donor is of the same wave, state and ownership: the nearest source id
    below that answered, else the nearest above. Without one an answer stays
    missing.
    """
    names = SERVICES[survey]
    bits = [F.when(F.col(s).isNull(), F.lit(1 << k).cast("long")).otherwise(0) for k, s in enumerate(names)]
    filled = fill_from_neighbours(answers.withColumn("unanswered", sum(bits[1:], bits[0])), ("wave_year", "state", "ownership"), "source_id", names)

    def named(test) -> list:
        return F.array_compact(F.array(*[F.when(test(s), F.lit(s)) for s in names]))

    return filled.select(
        F.lit(survey).alias("survey"), "wave_year", "source_id", named(lambda s: F.col(s) == 1).alias("services_offered"),
        named(lambda s: F.col(s).isNotNull() & (F.col("unanswered").bitwiseAND(F.lit(1 << names.index(s)).cast("long")) != 0)).alias("services_filled"),
        named(lambda s: F.col(s).isNull()).alias("services_missing"))


def fill_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all facilities with their missing answers filled; a rerun replaces them.

    Filling reads the facilities several times, so their answers are stored first.
    """
    wh = Warehouse.for_input(spark, data_dir)
    mh = wh.save(mh_answers(mh_responses(spark, data_dir)), NAMESPACE, "mh_answers")
    sa = wh.save(sa_answers(sa_responses(spark, data_dir)), NAMESPACE, "sa_answers")
    return wh.save(complete_answers(mh, "MH").unionByName(complete_answers(sa, "SA")), NAMESPACE, "completed")


# ---------------------------------------------------------------------------
# Weights
# ---------------------------------------------------------------------------


def _cell():
    """A facility's state and ownership as one text; NULL is a value of its own."""
    return F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("state", "ownership")])).alias("cell")


def cell_weights(panel: DataFrame) -> DataFrame:
    """survey, wave_year, cell (state and ownership) and the weight of its facilities.

    Cells are counted first, and only those few counts are compared. Cells
    missing in either wave are left out.
    """
    cells = panel.select("survey", "wave_year", _cell()).groupBy("survey", "wave_year", "cell").agg(F.count(F.lit(1)).alias("own"))
    survey = Window.partitionBy("survey")
    target = F.max(F.when(F.col("wave_year") == F.col("latest"), F.col("own"))).over(Window.partitionBy("survey", "cell"))
    shared = cells.withColumn("latest", F.max("wave_year").over(survey)).withColumn("target", target).where("target is not null")
    wave = Window.partitionBy("survey", "wave_year")
    return shared.select("survey", "wave_year", "cell", (
        (F.col("target") / F.sum("target").over(wave)) / (F.col("own") / F.sum("own").over(wave))).alias("weight"))


def _weighted(rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Rows with the weight of their cell, 0 where it has none; the few cells go to every task."""
    return rows.join(F.broadcast(cell_weights(panel)), ["survey", "wave_year", "cell"], "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0)))


def wave_weights(panel: DataFrame) -> DataFrame:
    """survey, wave_year, source_id and the weight that gives a wave the latest wave's mix of states and owners."""
    return _weighted(panel.select("survey", "wave_year", "source_id", _cell()), panel).select(
        "survey", "wave_year", "source_id", "weight")


def service_trends(panel: DataFrame) -> DataFrame:
    """Per survey, wave and service: the share of answering facilities that offer it, plain and weighted.

    All facilities of a cell weigh the same, so they are counted per cell before
    the counts are weighted.
    """
    rows = panel.where("wave_year is not null and source_id is not null").select("*", _cell())
    parts = []
    for survey, names in SERVICES.items():
        cells = rows.where(F.col("survey") == survey).groupBy("survey", "wave_year", "cell").agg(
            *[F.count_if(F.array_contains("services_offered", s)).alias(f"offering_{s}") for s in names],
            *[F.count_if(~F.array_contains("services_unanswered", s)).alias(f"answering_{s}") for s in names])

        def counts(service: str):
            kinds = ("offering", "answering")
            return F.struct(F.lit(service).alias("service"), *[F.sum(f"{kind}_{service}").alias(kind) for kind in kinds],
                            *[F.sum(F.col(f"{kind}_{service}") * F.col("weight")).alias(f"{kind}_weight") for kind in kinds])
        parts.append(_weighted(cells, panel).groupBy("survey", "wave_year").agg(
            F.array(*map(counts, names)).alias("counts")).select("survey", "wave_year", F.inline("counts")))
    return parts[0].unionByName(parts[1]).select(
        "survey", "wave_year", "service", F.try_divide("offering", "answering").alias("share"),
        F.try_divide("offering_weight", "answering_weight").alias("weighted_share"))


def weight_survey_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every facility's weight, and each service's plain and weighted share per wave; a rerun replaces both."""
    wh, panel = Warehouse.for_input(spark, data_dir), build_facility_panel(spark, data_dir)
    weights = wh.save(wave_weights(panel), NAMESPACE, "weights")
    wh.save(service_trends(panel), NAMESPACE, "service_trends")
    return weights


# ---------------------------------------------------------------------------
# History of corrections
# ---------------------------------------------------------------------------


def answer_versions(rows: DataFrame) -> DataFrame:
    """Every state of a facility's answers with the time it was valid, numbered from 1.

    ``rows`` are canonical SA rows. Of rows loaded at one time the greatest
    counts; a row equal to the one before it starts no version. Rows are ordered
    by loading time, so it doesn't matter when a delivery arrives.
    """
    loads = rows.where("casei_3 is not null").groupBy("wave_year", "casei_3", "loaded_at").agg(
        F.max(F.struct("state", *SA_ANSWERS)).alias("content"))
    order = Window.partitionBy("wave_year", "casei_3").orderBy("loaded_at")
    starts = loads.withColumns({"number": F.row_number().over(order), "before": F.lag("content").over(order)}).where(
        (F.col("number") == 1) | ~F.col("content").eqNullSafe(F.col("before")))
    return starts.select("wave_year", "casei_3", F.row_number().over(order).cast("bigint").alias("version"),
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to"), "content.*")


def build_sa_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all versions of the SA facilities, and rows without a source id beside them; a rerun replaces both."""
    wh, raw = Warehouse.for_input(spark, data_dir), read_table(spark, data_dir, "sa_responses")
    wh.save(raw.where(F.col(SA_SOURCE_ID_RAW).isNull()), SA_NAMESPACE, "history_without_id")
    history = answer_versions(sa_canonical_rows(raw))
    return wh.save(history, SA_NAMESPACE, "history", partition_by=["wave_year"]).select(*history.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------


def _filled_sql(survey: str) -> str:
    names = ", ".join(f"'{s}'" for s in SERVICES[survey])
    pick = "list_sort(coalesce(list(service) FILTER (WHERE {}), []))"
    return f"""
SELECT survey, wave_year, source_id, {pick.format("coalesce(code, below, above) = 1")} AS services_offered,
       {pick.format("code IS NULL AND coalesce(below, above) IS NOT NULL")} AS services_filled,
       {pick.format("coalesce(code, below, above) IS NULL")} AS services_missing
FROM (
  SELECT *, last_value(code IGNORE NULLS) OVER (g ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
         first_value(code IGNORE NULLS) OVER (g ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS above
  FROM (SELECT *, CASE WHEN list_contains(services_offered, service) THEN 1
                       WHEN NOT list_contains(services_unanswered, service) THEN 0 END AS code
        FROM (SELECT *, unnest([{names}]) AS service FROM ({BUILD_FACILITY_PANEL_SQL}) WHERE survey = '{survey}'))
  WINDOW g AS (PARTITION BY service, wave_year, state, ownership ORDER BY source_id))
GROUP BY survey, wave_year, source_id"""


FILL_MISSING_ANSWERS_SQL = _filled_sql("MH") + "\nUNION ALL\n" + _filled_sql("SA")

WEIGHT_SURVEY_WAVES_SQL = f"""
WITH panel AS ({BUILD_FACILITY_PANEL_SQL}),
cells AS (SELECT survey, wave_year, state, ownership, COUNT(*) AS n FROM panel GROUP BY ALL),
latest AS (SELECT * FROM cells c WHERE wave_year = (SELECT MAX(wave_year) FROM cells m WHERE m.survey = c.survey)),
shared AS (
  SELECT c.*, l.n AS target FROM cells c JOIN latest l
    ON c.survey = l.survey AND c.state IS NOT DISTINCT FROM l.state AND c.ownership IS NOT DISTINCT FROM l.ownership),
weights AS (
  SELECT *, (target / SUM(target) OVER w) / (n / SUM(n) OVER w) AS weight FROM shared WINDOW w AS (PARTITION BY survey, wave_year))
SELECT p.survey, p.wave_year, p.source_id, coalesce(w.weight, 0)::DOUBLE AS weight
FROM panel p LEFT JOIN weights w ON p.survey = w.survey AND p.wave_year = w.wave_year
  AND p.state IS NOT DISTINCT FROM w.state AND p.ownership IS NOT DISTINCT FROM w.ownership"""

_CONTENT = ", ".join(("state", *SA_ANSWERS))
_ROWS_SQL = f"""
SELECT wave_year, casei_3, state,
       CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS ownershp,
       ctypehi2, ctype1, otp, t_2eat_1t AS treatmt, s_2vc71 AS srvc71, ctypehi1, ctype_2c1 AS ctyperc1, s_2vc85 AS srvc85,
       CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END AS signlang, ctype_1l AS ctypeml,
       CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS lang16, s_2vc108 AS srvc108, s_2vc113 AS srvc113, loaded_at
FROM sa_responses WHERE casei_3 IS NOT NULL"""
BUILD_SA_HISTORY_SQL = f"""
WITH loads AS (
  SELECT * FROM ({_ROWS_SQL}) QUALIFY row_number() OVER (
    PARTITION BY wave_year, casei_3, loaded_at
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ("state", *SA_ANSWERS))}) = 1),
starts AS (
  SELECT * FROM loads WINDOW o AS (PARTITION BY wave_year, casei_3 ORDER BY loaded_at)
  QUALIFY row_number() OVER o = 1 OR ({_CONTENT}) IS DISTINCT FROM lag(({_CONTENT})) OVER o)
SELECT wave_year, casei_3, row_number() OVER o AS version, loaded_at AS valid_from, lead(loaded_at) OVER o AS valid_to, {_CONTENT}
FROM starts WINDOW o AS (PARTITION BY wave_year, casei_3 ORDER BY loaded_at)"""
