"""Daily case and death counts: per territory (country_daily) and per US county
(state_daily).

The comparison queries pair every territory row of a day with every county
row of that day. Their totals come from per-day aggregates of each side, so
no pair is ever built.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.operators import pair_totals
from wavelake.sources.tables import read_table

COUNTRY_TABLE = "country_daily"
STATE_TABLE = "state_daily"
MARCH_DAY = "2020-03-15"
MAY_DAY = "2020-05-09"
NAMED_TERRITORY = "Italy"


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered per-territory daily counts."""
    return read_table(spark, data_dir, COUNTRY_TABLE)


def state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered per-county daily counts."""
    return read_table(spark, data_dir, STATE_TABLE)


def _as_date(day: str | _dt.date):
    return F.lit(day).cast("date") if isinstance(day, str) else F.lit(day)


# ---------------------------------------------------------------------------
# Country versus county on one day, and on every day
# ---------------------------------------------------------------------------


def day_comparison(countries: DataFrame, states: DataFrame, day: str | _dt.date,
                   measure: str, country_alias: str, state_alias: str) -> DataFrame:
    """Totals of ``measure`` over all (territory row, county row) pairs of one
    day, per territory name; the name itself is not returned.

    country total = sum over the group's rows * county rows of the day;
    county total = group rows * sum over the county rows of the day.
    """
    d = _as_date(day)
    left = countries.where(F.col("date") == d).select("date", "countries_and_territories", measure)
    right = states.where(F.col("date") == d).select("date", measure)
    totals = pair_totals(left, right, on=["date"], by=["countries_and_territories"],
                         left_sums=[(country_alias, measure)],
                         right_sums=[(state_alias, measure)])
    return totals.select(country_alias, state_alias)


def deaths_in_march(spark: SparkSession, data_dir: str, day: str = MARCH_DAY) -> DataFrame:
    """Deaths on one March day: territory rows paired with county rows."""
    return day_comparison(country_daily(spark, data_dir), state_daily(spark, data_dir), day,
                          "deaths", "deathsbycountry", "deathsbystate")


def deaths_in_may(spark: SparkSession, data_dir: str, day: str = MAY_DAY) -> DataFrame:
    """Deaths on one May day: territory rows paired with county rows."""
    return day_comparison(country_daily(spark, data_dir), state_daily(spark, data_dir), day,
                          "deaths", "deathsbycountry", "deathsbystate")


def confirmed_cases_in_march(spark: SparkSession, data_dir: str, day: str = MARCH_DAY
                             ) -> DataFrame:
    """Confirmed cases on one March day: territory rows paired with county rows."""
    return day_comparison(country_daily(spark, data_dir), state_daily(spark, data_dir), day,
                          "confirmed_cases", "confirmedcasesbycountry", "confirmedcasesbystate")


def confirmed_cases_in_may(spark: SparkSession, data_dir: str, day: str = MAY_DAY) -> DataFrame:
    """Confirmed cases on one May day: territory rows paired with county rows."""
    return day_comparison(country_daily(spark, data_dir), state_daily(spark, data_dir), day,
                          "confirmed_cases", "confirmedcasesbycountry", "confirmedcasesbystate")


def all_days_comparison(countries: DataFrame, states: DataFrame) -> DataFrame:
    """The day comparison for every date in both tables at once, per (date,
    territory name), with the name returned and both measures."""
    left = countries.select("date", "countries_and_territories", "deaths", "confirmed_cases")
    right = states.select("date", "deaths", "confirmed_cases")
    return pair_totals(
        left, right, on=["date"], by=["date", "countries_and_territories"],
        left_sums=[("deathsbycountry", "deaths"), ("confirmedcasesbycountry", "confirmed_cases")],
        right_sums=[("deathsbystate", "deaths"), ("confirmedcasesbystate", "confirmed_cases")],
    ).select("date", "countries_and_territories", "deathsbycountry", "deathsbystate",
             "confirmedcasesbycountry", "confirmedcasesbystate")


def daily_comparison_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The territory-versus-county comparison for every date, territory returned."""
    return all_days_comparison(country_daily(spark, data_dir), state_daily(spark, data_dir))


# ---------------------------------------------------------------------------
# Listing, validation and rollups
# ---------------------------------------------------------------------------


def list_country_days(spark: SparkSession, data_dir: str,
                      territory: str = NAMED_TERRITORY) -> DataFrame:
    """Every row of one territory (exact name: case and spaces matter), all
    columns, repeats kept, ordered by year."""
    rows = country_daily(spark, data_dir).where(F.col("countries_and_territories") == territory)
    # Every row of a calendar year shares its sort key; the date and report
    # time split that one value over many range partitions.
    return rows.orderBy("year", "date", "reported_at")


def count_report(df: DataFrame, name: str) -> DataFrame:
    """Rows, repeated rows, negative-count rows and missing-count rows of a
    daily table, from one aggregate over its distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    negative = (F.col("confirmed_cases") < 0) | (F.col("deaths") < 0)
    missing = F.col("confirmed_cases").isNull() | F.col("deaths").isNull()
    return per_row.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(negative, F.col("_copies")).otherwise(0)).cast("bigint").alias("negative_rows"),
        F.sum(F.when(missing, F.col("_copies")).otherwise(0)).cast("bigint").alias("null_rows"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
             F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
             F.coalesce("negative_rows", F.lit(0)).alias("negative_rows"),
             F.coalesce("null_rows", F.lit(0)).alias("null_rows"))


def validate_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, negative and missing counts of both daily tables."""
    return count_report(country_daily(spark, data_dir), COUNTRY_TABLE).unionByName(
        count_report(state_daily(spark, data_dir), STATE_TABLE))


def weekly_counts(states: DataFrame) -> DataFrame:
    """Per state and Monday-start week: sums over distinct county rows."""
    rows = states.distinct().withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    return rows.groupBy("state", "week_start").agg(
        F.sum("confirmed_cases").alias("confirmed_cases"), F.sum("deaths").alias("deaths"))


def weekly_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) cases and deaths per state from distinct county rows."""
    return weekly_counts(state_daily(spark, data_dir))


def rolling_week_cases(countries: DataFrame) -> DataFrame:
    """Trailing seven-day average of new cases per territory code and day.

    Distinct rows are summed per (geo_id, date) first (NULL counts as 0), so
    the window sees at most one row per territory and calendar day; its
    partitions are bounded by the calendar, not by the data volume.
    """
    day_totals = countries.distinct().groupBy("geo_id", "date").agg(
        F.sum(F.coalesce("confirmed_cases", F.lit(0))).alias("_cases"))
    w = Window.partitionBy("geo_id").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return day_totals.select("geo_id", "date",
                             (F.sum("_cases").over(w) / F.lit(7.0)).alias("cases_7d_avg"))


def rolling_week_cases_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day average of new cases per territory code and day."""
    return rolling_week_cases(country_daily(spark, data_dir))


def death_quantiles(countries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily deaths per territory.

    ``percentile_approx`` keeps a mergeable sketch per group, combined
    map-side, so one territory with most of the rows is no hotter than any
    other. Rank error is at most n / ``accuracy``.
    """
    rows = countries.distinct().where(F.col("deaths").isNotNull())
    q = F.percentile_approx("deaths", [0.5, 0.9], accuracy)
    return rows.groupBy("geo_id").agg(q.alias("_q")).select(
        "geo_id", F.col("_q")[0].alias("median_deaths"), F.col("_q")[1].alias("p90_deaths"))


def approx_daily_deaths_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily deaths per territory code."""
    return death_quantiles(country_daily(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), as the plain day joins.
# ---------------------------------------------------------------------------


def _day_sql(day: str, measure: str, country_alias: str, state_alias: str) -> str:
    return f"""
SELECT CAST(SUM(c.{measure}) AS BIGINT) AS {country_alias},
       CAST(SUM(s.{measure}) AS BIGINT) AS {state_alias}
FROM country_daily c JOIN state_daily s ON CAST(c.date AS VARCHAR) = CAST(s.date AS VARCHAR)
WHERE CAST(c.date AS VARCHAR) = '{day}'
GROUP BY c.countries_and_territories"""


DEATHS_IN_MARCH_SQL = _day_sql(MARCH_DAY, "deaths", "deathsbycountry", "deathsbystate")
DEATHS_IN_MAY_SQL = _day_sql(MAY_DAY, "deaths", "deathsbycountry", "deathsbystate")
CONFIRMED_CASES_IN_MARCH_SQL = _day_sql(MARCH_DAY, "confirmed_cases", "confirmedcasesbycountry",
                                        "confirmedcasesbystate")
CONFIRMED_CASES_IN_MAY_SQL = _day_sql(MAY_DAY, "confirmed_cases", "confirmedcasesbycountry",
                                      "confirmedcasesbystate")

DAILY_COMPARISON_ALL_DATES_SQL = """
SELECT c.date, c.countries_and_territories,
       CAST(SUM(c.deaths) AS BIGINT) AS deathsbycountry,
       CAST(SUM(s.deaths) AS BIGINT) AS deathsbystate,
       CAST(SUM(c.confirmed_cases) AS BIGINT) AS confirmedcasesbycountry,
       CAST(SUM(s.confirmed_cases) AS BIGINT) AS confirmedcasesbystate
FROM country_daily c JOIN state_daily s ON c.date = s.date
GROUP BY c.date, c.countries_and_territories"""

LIST_COUNTRY_DAYS_SQL = "SELECT * FROM country_daily WHERE countries_and_territories = '{territory}'"

VALIDATE_DAILY_COUNTS_SQL = """
SELECT 'country_daily' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM country_daily)) AS BIGINT)
         AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE confirmed_cases < 0 OR deaths < 0) AS BIGINT) AS negative_rows,
       CAST(COUNT(*) FILTER (WHERE confirmed_cases IS NULL OR deaths IS NULL) AS BIGINT)
         AS null_rows
FROM country_daily
UNION ALL
SELECT 'state_daily', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM state_daily)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE confirmed_cases < 0 OR deaths < 0) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE confirmed_cases IS NULL OR deaths IS NULL) AS BIGINT)
FROM state_daily"""

WEEKLY_COUNTS_BY_STATE_SQL = """
SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(SUM(confirmed_cases) AS BIGINT) AS confirmed_cases, CAST(SUM(deaths) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM state_daily)
GROUP BY 1, 2"""

ROLLING_WEEK_CASES_BY_TERRITORY_SQL = """
WITH day_totals AS (
  SELECT geo_id, date, SUM(coalesce(confirmed_cases, 0)) AS cases
  FROM (SELECT DISTINCT * FROM country_daily) GROUP BY geo_id, date
)
SELECT a.geo_id, a.date, CAST(SUM(b.cases) AS DOUBLE) / 7 AS cases_7d_avg
FROM day_totals a JOIN day_totals b
  ON a.geo_id = b.geo_id AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.geo_id, a.date"""
