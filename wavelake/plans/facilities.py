"""All facilities of both surveys in one table, their service pairs, and their states' epidemic counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import label_codes, repair_sa_text
from wavelake.operators import one_per_key
from wavelake.plans.entities import mh_responses
from wavelake.plans.profiles import (
    MH_SERVICES_ANSWERS, REPAIR_SA_STATE_CODES_SQL, SA_SERVICES_ANSWERS, sa_responses,
)
from wavelake.plans.upserts import UPSERT_SA_CORRECTIONS_SQL, sa_canonical_rows, sa_current
from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import MH_OWNERSHIP_LABELS, SA_OWNERSHIP_LABELS, SA_SOURCE_ID_RAW

NAMESPACE = "facilities"


def _answers(rows: DataFrame, source_id: str, state, labels: dict[int, str], services: tuple[str, ...]) -> DataFrame:
    return rows.select(
        "wave_year", F.col(source_id).alias("source_id"), state.alias("state"), label_codes("ownershp", labels).alias("ownership"),
        *[F.when(F.col(s).isin(0, 1), F.col(s).cast("int")).alias(s) for s in sorted(services)])


def mh_answers(mh: DataFrame) -> DataFrame:
    """One row per MH facility: wave, source id, state, ownership label, and 1, 0 or NULL (unanswered) per service."""
    return _answers(one_per_key(mh, "caseid"), "caseid", F.upper(F.trim("lst")), MH_OWNERSHIP_LABELS, MH_SERVICES_ANSWERS)


def sa_answers(sa: DataFrame) -> DataFrame:
    """The same of the latest row per SA facility and wave."""
    return _answers(sa_current(sa_canonical_rows(sa)), "casei_3", repair_sa_text("state", "wave_year"),
                    SA_OWNERSHIP_LABELS, SA_SERVICES_ANSWERS)


def _panel_rows(answers: DataFrame, survey: str, services: tuple[str, ...]) -> DataFrame:
    names = sorted(services)
    return answers.select(
        F.lit(survey).alias("survey"), "wave_year", "source_id", "state", "ownership",
        F.array_compact(F.array(*[F.when(F.col(s) == 1, F.lit(s)) for s in names])).alias("services_offered"),
        F.array_compact(F.array(*[F.when(F.col(s).isNull(), F.lit(s)) for s in names])).alias("services_unanswered"))


def facility_panel(mh: DataFrame, sa: DataFrame) -> DataFrame:
    """One row per facility and wave: state, ownership label, services offered and unanswered.

    A service in neither list was answered No. MH has one row per source id, SA
    the latest row per wave and source id.
    """
    return _panel_rows(mh_answers(mh), "MH", MH_SERVICES_ANSWERS).unionByName(
        _panel_rows(sa_answers(sa), "SA", SA_SERVICES_ANSWERS))


def build_facility_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facility panel, and the SA rows without a source id beside it; a rerun replaces both."""
    wh, sa = Warehouse.for_input(spark, data_dir), sa_responses(spark, data_dir)
    wh.save(sa.where(F.col(SA_SOURCE_ID_RAW).isNull()), NAMESPACE, "sa_without_id")
    return wh.save(facility_panel(mh_responses(spark, data_dir), sa), NAMESPACE, "panel")


PAIR_COUNTS = ("answered", "offering_a", "offering_b", "offering_both")


def _count_pairs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts of all pairs of services by wave, for the facilities of one task.

    With a row per facility and a column per service, the product of the
    answers' transpose and the answers holds the counts of all pairs.
    """
    totals: dict[int | None, np.ndarray] = {}
    for batch in batches:
        answers = np.column_stack([batch[s].fill_null(-1).to_numpy() for s in names])
        waves = batch["wave_year"].dictionary_encode(null_encoding="encode")
        place = waves.indices.to_numpy()
        for number, wave in enumerate(waves.dictionary.to_pylist()):
            offers = (answers[place == number] == 1).astype(float)
            answered = offers + (answers[place == number] == 0)
            counts = np.stack([answered.T @ answered, offers.T @ answered, answered.T @ offers, offers.T @ offers])
            totals[wave] = totals.get(wave, 0) + counts.astype(np.int64)
    first, second = np.triu_indices(len(names), 1)
    for wave, counts in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([wave] * len(first), pa.int32()), *(pa.array([names[k] for k in of]) for of in (first, second)),
             *map(pa.array, counts[:, first, second])], ["wave_year", "service_a", "service_b", *PAIR_COUNTS])


def service_pairs(facilities: DataFrame, survey: str, services: tuple[str, ...]) -> DataFrame:
    """Per wave and pair of services: facilities answering both, offering each, and offering both.

    Every task counts its own facilities, so the shuffle carries one row per
    task, wave and pair.
    """
    names = sorted(services)
    answers = facilities.select(F.col("wave_year").cast("int"), *[F.col(s).cast("long") for s in names])
    pairs = answers.mapInArrow(
        lambda batches: _count_pairs(batches, names),
        "wave_year int, service_a string, service_b string, " + ", ".join(f"{c} long" for c in PAIR_COUNTS),
    ).groupBy("wave_year", "service_a", "service_b").agg(*[F.sum(c).alias(c) for c in PAIR_COUNTS])
    offering = F.col("offering_a") * F.col("offering_b")
    return pairs.select(
        F.lit(survey).alias("survey"), "*",
        F.when(offering > 0, F.col("offering_both") * F.col("answered") / offering).alias("lift"))


def services_offered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many facilities offer both of two services; a lift above 1 is more than chance."""
    mh = one_per_key(mh_responses(spark, data_dir).select("caseid", "wave_year", *MH_SERVICES_ANSWERS), "caseid")
    sa = sa_current(sa_canonical_rows(sa_responses(spark, data_dir)))
    return service_pairs(mh, "MH", MH_SERVICES_ANSWERS).unionByName(service_pairs(sa, "SA", SA_SERVICES_ANSWERS))


def _latest_wave(counts: DataFrame) -> DataFrame:
    return counts.join(counts.agg(F.max("wave_year").alias("wave_year")), "wave_year").drop("wave_year")


def care_and_cases(mh: DataFrame, sa: DataFrame, daily: DataFrame) -> DataFrame:
    """Per state: facilities of each survey's latest wave beside all confirmed cases and deaths.

    The daily table names a state with its two-letter code at the end. Each
    part is counted per state before they meet.
    """
    by = ["wave_year", "state"]
    mh = _latest_wave(mh.select("wave_year", F.upper(F.trim("lst")).alias("state"), "caseid").groupBy(*by).agg(
        F.count_distinct("caseid").alias("mh_facilities")))
    sa = _latest_wave(sa_current(sa_canonical_rows(sa)).withColumn(
        "state", repair_sa_text("state", "wave_year")).groupBy(*by).agg(F.count(F.lit(1)).alias("sa_facilities")))
    cases = daily.distinct().groupBy(F.substring(F.trim("state"), -2, 2).alias("state")).agg(
        F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths"))
    parts = mh.unionByName(sa, allowMissingColumns=True).unionByName(cases, allowMissingColumns=True)
    return parts.where(F.col("state").isNotNull()).groupBy("state").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("mh_facilities", "sa_facilities")],
        *[F.sum(c).alias(c) for c in ("confirmed_cases", "deaths")]).withColumn(
        "cases_per_mh_facility", F.when(F.col("mh_facilities") > 0, F.col("confirmed_cases") / F.col("mh_facilities")))


def facilities_and_cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment facilities of both surveys beside the epidemic's counts, per state."""
    return care_and_cases(mh_responses(spark, data_dir), sa_responses(spark, data_dir),
                          read_table(spark, data_dir, "state_daily"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_SA_FACILITIES = f"""(SELECT f.* REPLACE (r.state_repaired AS state) FROM ({UPSERT_SA_CORRECTIONS_SQL}) f
  JOIN ({REPAIR_SA_STATE_CODES_SQL}) r ON r.wave_year = f.wave_year AND r.state IS NOT DISTINCT FROM f.state)"""


def _named(services: tuple[str, ...], test: str) -> str:
    items = ", ".join(f"CASE WHEN {test.format(s)} THEN '{s}' END" for s in sorted(services))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _labelled(labels: dict[int, str]) -> str:
    return "CASE ownershp " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items()) + " ELSE ownershp::VARCHAR END"


BUILD_FACILITY_PANEL_SQL = "\nUNION ALL\n".join(f"""
SELECT '{survey}' AS survey, wave_year, {key} AS source_id, {state} AS state, {_labelled(labels)} AS ownership,
       {_named(services, "{} = 1")} AS services_offered,
       {_named(services, "{0} IS NULL OR {0} NOT IN (0, 1)")} AS services_unanswered
FROM {rows}""" for survey, key, state, labels, services, rows in (
    ("MH", "caseid", "upper(trim(lst))", MH_OWNERSHIP_LABELS, MH_SERVICES_ANSWERS, "(SELECT DISTINCT * FROM mh_responses)"),
    ("SA", "casei_3", "state", SA_OWNERSHIP_LABELS, SA_SERVICES_ANSWERS, _SA_FACILITIES)))

SERVICES_OFFERED_TOGETHER_SQL = "\nUNION ALL\n".join(f"""
SELECT '{survey}' AS survey, a.wave_year, a.service AS service_a, b.service AS service_b,
       COUNT(*) FILTER (WHERE a.code IN (0, 1) AND b.code IN (0, 1)) AS answered,
       COUNT(*) FILTER (WHERE a.code = 1 AND b.code IN (0, 1)) AS offering_a,
       COUNT(*) FILTER (WHERE a.code IN (0, 1) AND b.code = 1) AS offering_b,
       COUNT(*) FILTER (WHERE a.code = 1 AND b.code = 1) AS offering_both,
       offering_both * answered / nullif(offering_a * offering_b, 0) AS lift
FROM (SELECT wave_year, {key} AS id, service, code FROM {rows}
      UNPIVOT INCLUDE NULLS (code FOR service IN ({', '.join(services)}))) a
JOIN (SELECT wave_year, {key} AS id, service, code FROM {rows}
      UNPIVOT INCLUDE NULLS (code FOR service IN ({', '.join(services)}))) b
  ON a.id = b.id AND a.wave_year = b.wave_year AND a.service < b.service
GROUP BY a.wave_year, a.service, b.service""" for survey, key, services, rows in (
    ("MH", "caseid", MH_SERVICES_ANSWERS, "(SELECT DISTINCT * FROM mh_responses)"),
    ("SA", "casei_3", SA_SERVICES_ANSWERS, _SA_FACILITIES)))

FACILITIES_AND_CASES_BY_STATE_SQL = f"""
WITH mh AS (SELECT upper(trim(lst)) AS state, COUNT(DISTINCT caseid) AS n FROM mh_responses
            WHERE wave_year = (SELECT MAX(wave_year) FROM mh_responses) GROUP BY 1),
sa_all AS {_SA_FACILITIES},
sa AS (SELECT state, COUNT(*) AS n FROM sa_all WHERE wave_year = (SELECT MAX(wave_year) FROM sa_all) GROUP BY 1),
cases AS (SELECT right(trim(state), 2) AS state, SUM(confirmed_cases)::BIGINT AS confirmed_cases, SUM(deaths)::BIGINT AS deaths
          FROM (SELECT DISTINCT * FROM state_daily) GROUP BY 1),
states AS (SELECT state FROM mh UNION SELECT state FROM sa UNION SELECT state FROM cases)
SELECT s.state, coalesce(mh.n, 0) AS mh_facilities, coalesce(sa.n, 0) AS sa_facilities, confirmed_cases, deaths,
       confirmed_cases / nullif(mh.n, 0) AS cases_per_mh_facility
FROM states s LEFT JOIN mh USING (state) LEFT JOIN sa USING (state) LEFT JOIN cases USING (state)
WHERE s.state IS NOT NULL"""
