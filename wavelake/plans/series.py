"""Gap-free daily series of every territory and state, and the outbreaks in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse

NAMESPACE = "daily"
COUNTS = ("confirmed_cases", "deaths")
RATE_DAYS, OUTBREAK_RATE = 14, 25.0
"""Days that a rate of new cases covers, and the cases per 100,000 people in them that make an outbreak."""


def daily_counts(territories: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per level, code and reported day.

    Reports of one territory and day are revisions: the latest counts, of tied
    ones the greatest. County rows of a state and day are added up, repeated rows
    once.
    """
    latest = territories.groupBy(F.col("geo_id").alias("code"), "date").agg(
        F.max(F.struct("reported_at", *COUNTS)).alias("latest"))
    states = counties.distinct().groupBy(F.col("state").alias("code"), "date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return latest.select(F.lit("territory").alias("level"), "code", "date", *[f"latest.{c}" for c in COUNTS]).unionByName(
        states.select(F.lit("state").alias("level"), "code", "date", *COUNTS))


def daily_series(days: DataFrame) -> DataFrame:
    """Every calendar day of each code from its first to its last, with running totals.

    A day's row is repeated up to the next reported day with its counts left
    out, so the calendar needs no table and no join. Missing counts add nothing
    to the totals.
    """
    order = Window.partitionBy("level", "code").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(order), 1), F.col("date"))
    totals = [F.coalesce(F.sum(c).over(order), F.lit(0)).alias(f"total_{c}") for c in COUNTS]
    filled = days.select("*", until.alias("_until"), *totals).withColumn(
        "_day", F.explode(F.sequence("date", "_until", F.expr("interval 1 day"))))
    return filled.select("level", "code", F.col("_day").alias("date"),
                         *[F.when(F.col("_day") == F.col("date"), F.col(c)).alias(c) for c in COUNTS],
                         *[f"total_{c}" for c in COUNTS])


def series_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series of the delivered tables, as a lazy plan."""
    return daily_series(daily_counts(read_table(spark, data_dir, "country_daily"), read_table(spark, data_dir, "state_daily")))


def build_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily series of all territories and states; a rerun replaces it."""
    series = series_of(spark, data_dir)
    return Warehouse.for_input(spark, data_dir).save(series, NAMESPACE, "series", partition_by=["level"]).select(*series.columns)


def outbreaks(series: DataFrame, people: DataFrame, threshold: float = OUTBREAK_RATE) -> DataFrame:
    """Runs of days on which a territory's rate of new cases reaches the threshold.

    ``series`` has every day of each code; ``people`` has code and population.
    The rate is the cases of two weeks per 100,000 people. Runs are told apart
    by the distance between a day and its number among the days above.
    """
    order = Window.partitionBy("code").orderBy("date")
    cases = F.coalesce("confirmed_cases", F.lit(0))
    recent = F.sum(cases).over(order.rowsBetween(1 - RATE_DAYS, 0))
    rates = series.select("code", "date", cases.alias("cases"), recent.alias("recent")).join(people, "code").select(
        "code", "date", "cases", (F.lit(100_000.0) * F.col("recent") / F.col("population")).alias("rate"))
    above = rates.where(F.col("rate") >= threshold).withColumn("run", F.date_sub("date", F.row_number().over(order)))
    least_late: Column = F.max(F.struct("rate", (-F.unix_date("date")).alias("day"))).alias("peak")
    return above.groupBy("code", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.sum("cases").alias("confirmed_cases"), least_late).select(
        F.col("code").alias("geo_id"), "start_date", "end_date", "days", "confirmed_cases",
        F.date_from_unix_date((-F.col("peak.day")).cast("int")).alias("peak_date"), F.col("peak.rate").alias("peak_rate"))


def outbreak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each territory had an outbreak, how long it lasted and how high it rose."""
    people = read_table(spark, data_dir, "country_daily").groupBy(F.col("geo_id").alias("code")).agg(
        F.max("pop_data_2019").alias("population")).where("population > 0")
    return outbreaks(series_of(spark, data_dir).where("level = 'territory'"), people)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): a calendar joined to the reported days.
# ---------------------------------------------------------------------------

BUILD_DAILY_SERIES_SQL = """
WITH days AS (
  SELECT 'territory' AS level, geo_id AS code, date, confirmed_cases, deaths FROM country_daily
  QUALIFY row_number() OVER (PARTITION BY geo_id, date ORDER BY reported_at DESC NULLS LAST,
                             confirmed_cases DESC NULLS LAST, deaths DESC NULLS LAST) = 1
  UNION ALL
  SELECT 'state', state, date, SUM(confirmed_cases)::BIGINT, SUM(deaths)::BIGINT
  FROM (SELECT DISTINCT * FROM state_daily) GROUP BY state, date),
calendar AS (
  SELECT level, code, unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY))::DATE AS date FROM days GROUP BY level, code)
SELECT level, code, date, confirmed_cases, deaths,
       SUM(coalesce(confirmed_cases, 0)) OVER running::BIGINT AS total_confirmed_cases,
       SUM(coalesce(deaths, 0)) OVER running::BIGINT AS total_deaths
FROM calendar LEFT JOIN days USING (level, code, date)
WINDOW running AS (PARTITION BY level, code ORDER BY date)"""

OUTBREAK_PERIODS_SQL = f"""
WITH people AS (SELECT geo_id, MAX(pop_data_2019) AS population FROM country_daily GROUP BY geo_id),
rates AS (
  SELECT code AS geo_id, date, coalesce(confirmed_cases, 0) AS cases,
         100000.0::DOUBLE * SUM(coalesce(confirmed_cases, 0)) OVER (
           PARTITION BY code ORDER BY date ROWS BETWEEN {RATE_DAYS - 1} PRECEDING AND CURRENT ROW) / population AS rate
  FROM ({BUILD_DAILY_SERIES_SQL}) s JOIN people ON code = people.geo_id WHERE level = 'territory' AND population > 0),
marked AS (
  SELECT *, SUM(CASE WHEN rate >= {OUTBREAK_RATE} THEN 0 ELSE 1 END) OVER (PARTITION BY geo_id ORDER BY date) AS run FROM rates)
SELECT geo_id, MIN(date) AS start_date, MAX(date) AS end_date, COUNT(*) AS days, SUM(cases)::BIGINT AS confirmed_cases,
       arg_max(date, (rate, -epoch(date))) AS peak_date, MAX(rate) AS peak_rate
FROM marked WHERE rate >= {OUTBREAK_RATE} GROUP BY geo_id, run"""
