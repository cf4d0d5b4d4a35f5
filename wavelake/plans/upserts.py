"""Merging deliveries into current tables.

SA waves are re-sent with corrections: the current table keeps, per wave and
source id, the row with the latest ``loaded_at``. MH deliveries repeat rows
verbatim, so the MH table keeps their distinct rows. Both merges are ordinary
aggregates (SA: ``max`` of a struct led by the ordering column), which are
combined map-side, insensitive to input order and batch splits, and
idempotent: merging the same input again changes nothing. Stored tables are
partitioned by wave, and a batch rewrites only the waves it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.operators import latest_per_key
from wavelake.plans.entities import canonical_sa, mh_responses
from wavelake.session import small_reads
from wavelake.sources.tables import SOURCE_FILE, SOURCE_ROW, read_table, read_with_position
from wavelake.sources.warehouse import Warehouse
from wavelake.surveys import SA_ANSWERS, SA_SOURCE_ID_RAW

SA_CURRENT_COLUMNS = ("wave_year", "casei_3", "state", *SA_ANSWERS, "loaded_at")


def sa_canonical_rows(raw: DataFrame) -> DataFrame:
    """Staged SA rows with canonical answer names, ``casei_3`` kept as the id."""
    rows = canonical_sa(raw)
    return rows.select("wave_year", F.col("source_id").alias("casei_3"), "state",
                       *SA_ANSWERS, "loaded_at")


def sa_current(rows: DataFrame) -> DataFrame:
    """Latest row per (wave_year, casei_3) among canonical SA rows with an id."""
    with_id = rows.where(F.col("casei_3").isNotNull())
    latest = latest_per_key(with_id, ["wave_year", "casei_3"], "loaded_at",
                            ["state", *SA_ANSWERS])
    return latest.select(*SA_CURRENT_COLUMNS)


def merge_sa_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after applying a batch of canonical SA rows."""
    rows = batch if current is None else current.select(*SA_CURRENT_COLUMNS).unionByName(
        batch.select(*SA_CURRENT_COLUMNS))
    return sa_current(rows)


SA_NAMESPACE = "sa_staging"
SA_CURRENT_TABLE = "sa_current"
SA_QUARANTINE_TABLE = "sa_quarantine"


def apply_sa_batch(wh: Warehouse, batch_raw: DataFrame, current_table: str = SA_CURRENT_TABLE,
                   quarantine_table: str = SA_QUARANTINE_TABLE) -> DataFrame | None:
    """Merge delivered SA rows into the stored current table.

    Rows without a source id go to the quarantine table as they were delivered.
    Without an id equal rows can't be told to be copies, so all are kept; a
    replayed batch is recognised by the rows' delivered positions. The waves the batch touches are merged with
    their stored rows and written as new partition folders, which also cuts
    the lineage to the old ones; other waves are left as they are.
    """
    batch = sa_canonical_rows(batch_raw)
    bad = batch_raw.where(F.col(SA_SOURCE_ID_RAW).isNull())
    good = batch.where(F.col("casei_3").isNotNull())
    if wh.exists(SA_NAMESPACE, quarantine_table):
        bad = wh.table(SA_NAMESPACE, quarantine_table).select(*bad.columns).unionByName(bad)
    position = [c for c in (SOURCE_FILE, SOURCE_ROW) if c in bad.columns]
    wh.save(bad.dropDuplicates(position or None), SA_NAMESPACE, quarantine_table)
    # Only the waves the batch touches are merged and rewritten; the list of
    # wave years is a handful of values.
    waves = [r[0] for r in good.select("wave_year").distinct().collect()]
    if not waves:
        return wh.table(SA_NAMESPACE, current_table) if wh.exists(
            SA_NAMESPACE, current_table) else None
    current = None
    if wh.exists(SA_NAMESPACE, current_table):
        current = wh.table(SA_NAMESPACE, current_table).where(F.col("wave_year").isin(waves))
    merged = merge_sa_batch(current, good)
    with small_reads(wh.spark):
        return wh.save_partitions(merged, SA_NAMESPACE, current_table, "wave_year", waves)


def upsert_sa_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every SA delivery into the stored current table and return it."""
    wh = Warehouse.for_input(spark, data_dir)
    apply_sa_batch(wh, read_with_position(spark, data_dir, "sa_responses"))
    return wh.table(SA_NAMESPACE, SA_CURRENT_TABLE).select(*SA_CURRENT_COLUMNS)


def correction_report(rows: DataFrame) -> DataFrame:
    """Per wave and SA answer: facilities, and how many of them a later
    delivery changed (first delivered answer against the current one,
    NULL-safe).

    The first and the latest version per facility come from one aggregate
    (``min`` and ``max`` of a struct led by ``loaded_at``), combined map-side.
    Changes are counted per wave before the counts are turned into rows.
    """
    with_id = rows.where(F.col("casei_3").isNotNull())
    version = F.struct(F.col("loaded_at"), F.col("state"), *[F.col(a) for a in SA_ANSWERS])
    ends = with_id.groupBy("wave_year", "casei_3").agg(F.min(version).alias("_first"),
                                                       F.max(version).alias("_last"))
    per_wave = ends.groupBy("wave_year").agg(F.count(F.lit(1)).alias("facilities"), *[
        F.count_if(~F.col(f"_first.{a}").eqNullSafe(F.col(f"_last.{a}"))).alias(a)
        for a in SA_ANSWERS])
    return per_wave.unpivot(["wave_year", "facilities"], list(SA_ANSWERS), "column_name", "changed").select(
        "wave_year", "column_name", "facilities", "changed")


def sa_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SA answers re-sent corrections changed, per wave."""
    return correction_report(sa_canonical_rows(read_table(spark, data_dir, "sa_responses")))


def correction_delays(rows: DataFrame) -> DataFrame:
    """Per wave: facilities delivered more than once, and how long after the
    first delivery their latest one arrived (mean and longest, in days).

    One aggregate per facility (first and last delivery time), then one per
    wave over those few values.
    """
    per_id = rows.where(F.col("casei_3").isNotNull()).groupBy("wave_year", "casei_3").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    delay = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(86_400_000_000.0)
    resent = per_id.where(F.col("_last") > F.col("_first")).withColumn("_delay", delay)
    return resent.groupBy("wave_year").agg(
        F.count(F.lit(1)).alias("corrected_facilities"),
        F.avg("_delay").alias("mean_delay_days"),
        F.max("_delay").alias("max_delay_days"))


def sa_correction_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the first delivery SA facilities were re-sent, per wave."""
    return correction_delays(sa_canonical_rows(read_table(spark, data_dir, "sa_responses")))


# ---------------------------------------------------------------------------
# MH: one row per source id
# ---------------------------------------------------------------------------

MH_NAMESPACE = "mh_staging"
MH_MERGED_TABLE = "mh_merged"


def merge_mh_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per source id: rows that share an id are copies, so distinct rows are enough."""
    rows = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return rows.distinct()


def apply_mh_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge MH rows into the stored table, partitioned by wave year; only the
    waves the batch touches are rewritten. A source id belongs to one wave
    (its first four digits), so merging wave by wave keeps one row per id."""
    waves = [r[0] for r in batch.select("wave_year").distinct().collect()]
    current = None
    if wh.exists(MH_NAMESPACE, MH_MERGED_TABLE):
        current = wh.table(MH_NAMESPACE, MH_MERGED_TABLE).where(F.col("wave_year").isin(waves))
    merged = merge_mh_batch(current, batch)
    return wh.save_partitions(merged, MH_NAMESPACE, MH_MERGED_TABLE, "wave_year", waves)


LATE_FILE_MARK = "late-"


def late_deliveries(mh: DataFrame) -> DataFrame:
    """Per MH wave: rows that came in late files, the facilities they cover,
    and how many of those facilities no regular file of the wave delivered.

    Late files are those whose name starts with ``late-``. One aggregate per
    (wave, source id) marks where a facility was delivered, a second one per
    wave counts; both combine map-side.
    """
    name = F.element_at(F.split("source_file", "/"), -1)
    late = name.startswith(LATE_FILE_MARK)
    per_id = mh.where(F.col("caseid").isNotNull()).groupBy("wave_year", "caseid").agg(
        F.sum(F.when(late, 1).otherwise(0)).alias("_late_rows"),
        F.max(F.when(late, 0).otherwise(1)).alias("_regular"))
    return per_id.groupBy("wave_year").agg(
        F.sum("_late_rows").cast("bigint").alias("late_rows"),
        F.count(F.when(F.col("_late_rows") > 0, 1)).alias("late_facilities"),
        F.count(F.when((F.col("_late_rows") > 0) & (F.col("_regular") == 0), 1))
        .alias("new_facilities"))


def mh_late_files_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each MH wave arrived in late files, and how much of it was new."""
    return late_deliveries(mh_responses(spark, data_dir))


def upsert_mh_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the MH deliveries into the stored one-row-per-id table and return it."""
    wh = Warehouse.for_input(spark, data_dir)
    batch = mh_responses(spark, data_dir)
    apply_mh_batch(wh, batch)
    return wh.table(MH_NAMESPACE, MH_MERGED_TABLE).select(*batch.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

UPSERT_MH_WAVES_SQL = "SELECT DISTINCT * FROM mh_responses"

# Latest row per key; when the latest loaded_at is shared by differing rows the
# greatest row wins, as in the Spark plan (struct order, NULLs first).
UPSERT_SA_CORRECTIONS_SQL = f"""
SELECT wave_year, casei_3, state, ownershp, ctypehi2, ctype1, otp, treatmt, srvc71, ctypehi1,
       ctyperc1, srvc85, signlang, ctypeml, lang16, srvc108, srvc113, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY wave_year, casei_3
      ORDER BY loaded_at DESC NULLS LAST, state DESC NULLS LAST, ownershp DESC NULLS LAST,
               ctypehi2 DESC NULLS LAST, ctype1 DESC NULLS LAST, otp DESC NULLS LAST,
               treatmt DESC NULLS LAST, srvc71 DESC NULLS LAST, ctypehi1 DESC NULLS LAST,
               ctyperc1 DESC NULLS LAST, srvc85 DESC NULLS LAST, signlang DESC NULLS LAST,
               ctypeml DESC NULLS LAST, lang16 DESC NULLS LAST, srvc108 DESC NULLS LAST,
               srvc113 DESC NULLS LAST) AS rn
  FROM (
    SELECT wave_year, casei_3, state,
           CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS ownershp,
           ctypehi2, ctype1, otp, t_2eat_1t AS treatmt, s_2vc71 AS srvc71, ctypehi1,
           ctype_2c1 AS ctyperc1, s_2vc85 AS srvc85,
           CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END AS signlang,
           ctype_1l AS ctypeml, CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS lang16,
           s_2vc108 AS srvc108, s_2vc113 AS srvc113, loaded_at
    FROM sa_responses WHERE casei_3 IS NOT NULL
  )
)
WHERE rn = 1"""

_SA_CANONICAL_ROWS_SQL = """
SELECT wave_year, casei_3, state,
       CASE WHEN wave_year = 2017 THEN ow_5e_2shp ELSE owne_2shp END AS ownershp,
       ctypehi2, ctype1, otp, t_2eat_1t AS treatmt, s_2vc71 AS srvc71, ctypehi1,
       ctype_2c1 AS ctyperc1, s_2vc85 AS srvc85,
       CASE WHEN wave_year = 2017 THEN sig_5la_5g ELSE signlang END AS signlang,
       ctype_1l AS ctypeml, CASE WHEN wave_year = 2017 THEN la_5g16 ELSE lang16 END AS lang16,
       s_2vc108 AS srvc108, s_2vc113 AS srvc113, loaded_at
FROM sa_responses WHERE casei_3 IS NOT NULL"""

_ORDER = ", ".join(f"{c} {{d}} NULLS {{n}}" for c in ("loaded_at", "state", *SA_ANSWERS))

SA_CORRECTION_REPORT_SQL = f"""
WITH r AS ({_SA_CANONICAL_ROWS_SQL}),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY wave_year, casei_3
                            ORDER BY {_ORDER.format(d='ASC', n='FIRST')}) AS up,
         row_number() OVER (PARTITION BY wave_year, casei_3
                            ORDER BY {_ORDER.format(d='DESC', n='LAST')}) AS down
  FROM r
),
pairs AS (
  SELECT f.wave_year, {', '.join(f"CASE WHEN f.{a} IS NOT DISTINCT FROM l.{a} THEN 0 ELSE 1 END AS {a}" for a in SA_ANSWERS)}
  FROM ranked f JOIN ranked l ON f.wave_year = l.wave_year AND f.casei_3 = l.casei_3
  WHERE f.up = 1 AND l.down = 1
)
SELECT wave_year, column_name, CAST(COUNT(*) AS BIGINT) AS facilities,
       CAST(SUM(changed) AS BIGINT) AS changed
FROM pairs UNPIVOT (changed FOR column_name IN ({', '.join(SA_ANSWERS)}))
GROUP BY wave_year, column_name"""

SA_CORRECTION_DELAYS_SQL = """
WITH per_id AS (
  SELECT wave_year, casei_3, MIN(loaded_at) AS first_at, MAX(loaded_at) AS last_at
  FROM sa_responses WHERE casei_3 IS NOT NULL GROUP BY wave_year, casei_3
), resent AS (
  SELECT wave_year, (epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0 AS delay
  FROM per_id WHERE last_at > first_at
)
SELECT wave_year, CAST(COUNT(*) AS BIGINT) AS corrected_facilities,
       AVG(delay)::DOUBLE AS mean_delay_days, MAX(delay)::DOUBLE AS max_delay_days
FROM resent GROUP BY wave_year"""

MH_LATE_FILES_BY_WAVE_SQL = """
WITH rows AS (
  SELECT wave_year, caseid,
         starts_with(split_part(source_file, '/', -1), 'late-') AS late
  FROM mh_responses WHERE caseid IS NOT NULL
), per_id AS (
  SELECT wave_year, caseid, SUM(CASE WHEN late THEN 1 ELSE 0 END) AS late_rows,
         MAX(CASE WHEN late THEN 0 ELSE 1 END) AS regular
  FROM rows GROUP BY wave_year, caseid
)
SELECT wave_year, CAST(SUM(late_rows) AS BIGINT) AS late_rows,
       CAST(COUNT(*) FILTER (WHERE late_rows > 0) AS BIGINT) AS late_facilities,
       CAST(COUNT(*) FILTER (WHERE late_rows > 0 AND regular = 0) AS BIGINT) AS new_facilities
FROM per_id GROUP BY wave_year"""
