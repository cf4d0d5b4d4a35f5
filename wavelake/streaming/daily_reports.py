"""Running per-territory totals from daily reports arriving as a stream.

Repeated reports must count once, however late they arrive, so the stream
keeps one state entry per distinct report, and no report is dropped for
lateness. The deduplication is a streaming aggregate over the full report,
which Spark combines map-side before the shuffle: a report delivered a huge
number of times is reduced to one row per task before it reaches its state
partition, instead of sending every copy there.

The aggregate records when each distinct report was first and last seen,
both as the micro-batch time. In the rows a micro-batch emits, a report whose
first and last sighting are both this batch is new; a report seen before
carries an older first sighting. Only new reports are added to the stored
totals. Each stored total row carries the id of the batch that wrote it, and
a batch whose id is not above the stored one is skipped, so a batch replayed
after a restart is never counted twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.sources.tables import SOURCE_FILE, SOURCE_ROW, read_table
from wavelake.sources.warehouse import Warehouse
from wavelake.streaming.sources import checkpoint_for, stream_table

NAMESPACE = "daily"
TOTALS_TABLE = "territory_totals"
TOTALS_COLUMNS = ("geo_id", "reports", "confirmed_cases", "deaths", "last_reported_at")
BATCH_COLUMN = "applied_batch"
# Files per micro-batch when a backlog is read; each batch rewrites the small
# totals table once.
FILES_PER_BATCH = 64


def running_totals(reports: DataFrame) -> DataFrame:
    """Per geo_id: distinct reports, their case and death sums, latest report
    (the batch definition of the totals)."""
    return _totals(reports.distinct())


def _totals(distinct_reports: DataFrame) -> DataFrame:
    return distinct_reports.groupBy("geo_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("confirmed_cases").alias("confirmed_cases"),
        F.sum("deaths").alias("deaths"),
        F.max("reported_at").alias("last_reported_at"))


def sightings(reports: DataFrame) -> DataFrame:
    """Each distinct report with the first and last micro-batch time it was seen."""
    seen = reports.withColumn("_seen", F.current_timestamp())
    return seen.groupBy(*reports.columns).agg(F.min("_seen").alias("_first_seen"),
                                              F.max("_seen").alias("_last_seen"))


def new_reports(emitted: DataFrame) -> DataFrame:
    """The distinct reports a micro-batch saw for the first time."""
    return emitted.where(F.col("_first_seen") == F.col("_last_seen")).drop(
        "_first_seen", "_last_seen")


def add_to_totals(wh: Warehouse, delta: DataFrame, batch_id: int) -> DataFrame | None:
    """Add per-territory totals of new reports to the stored totals.

    Skipped when the stored totals already hold this batch. Returns the
    stored table, or None when nothing was written.
    """
    delta = delta.select(*TOTALS_COLUMNS)
    if wh.exists(NAMESPACE, TOTALS_TABLE):
        current = wh.table(NAMESPACE, TOTALS_TABLE)
        applied = current.agg(F.max(BATCH_COLUMN)).first()[0]
        if applied is not None and batch_id <= applied:
            return None
        delta = current.select(*TOTALS_COLUMNS).unionByName(delta).groupBy("geo_id").agg(
            F.sum("reports").alias("reports"),
            F.sum("confirmed_cases").alias("confirmed_cases"),
            F.sum("deaths").alias("deaths"),
            F.max("last_reported_at").alias("last_reported_at"))
    merged = delta.select(*TOTALS_COLUMNS, F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
    return wh.save(merged, NAMESPACE, TOTALS_TABLE)


def run_daily_totals(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Run the totals stream until every available file is merged, then stop."""
    def merge(emitted: DataFrame, batch_id: int) -> None:
        fresh = new_reports(emitted)
        if not fresh.isEmpty():
            add_to_totals(wh, _totals(fresh), batch_id)
        # Micro-batch times are in milliseconds; waiting a little makes the
        # next batch's time strictly later, which the first/last sighting
        # comparison relies on.
        time.sleep(0.005)

    query = (sightings(stream).writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily reports into running per-territory totals and return them."""
    wh = Warehouse.for_input(spark, data_dir)
    empty = running_totals(read_table(spark, data_dir, "country_daily")).limit(0).select(
        *TOTALS_COLUMNS, F.lit(None).cast("bigint").alias(BATCH_COLUMN))
    checkpoint = checkpoint_for(wh, NAMESPACE, TOTALS_TABLE, empty, "daily_totals")
    stream = stream_table(spark, data_dir, "country_daily", max_files_per_trigger=FILES_PER_BATCH)
    # A repeated report is one report wherever it was delivered.
    run_daily_totals(wh, stream.drop(SOURCE_FILE, SOURCE_ROW), checkpoint)
    return wh.table(NAMESPACE, TOTALS_TABLE).select(*TOTALS_COLUMNS)


# Reference SQL (DuckDB): the batch result the stream must converge to.
STREAM_DAILY_REPORTS_SQL = """
SELECT geo_id, CAST(COUNT(*) AS BIGINT) AS reports,
       CAST(SUM(confirmed_cases) AS BIGINT) AS confirmed_cases,
       CAST(SUM(deaths) AS BIGINT) AS deaths, MAX(reported_at) AS last_reported_at
FROM (SELECT DISTINCT * FROM country_daily) GROUP BY geo_id"""
