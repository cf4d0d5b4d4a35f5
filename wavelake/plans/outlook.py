"""What the daily series say about coming weeks: forecasts, and territories that run ahead of a state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.plans.series import BUILD_DAILY_SERIES_SQL, NAMESPACE, series_of
from wavelake.sources.warehouse import Warehouse

HORIZON = 14
"""Days to forecast, and past days on which the forecast is tested."""
TREND_DAYS = 14
"""Days between the two weeks whose levels are compared for the trend."""
DAMPING = 0.8
"""How much of the trend carries on: 0 keeps the last level, 1 continues the growth in full."""
MOST_GROWTH = 2.0
"""The greatest weekly growth that a forecast continues; its inverse bounds the decline."""

LONGEST_LEAD, RANKS = 8, 5


# ---------------------------------------------------------------------------
# Forecast
# ---------------------------------------------------------------------------


def forecasts(series: DataFrame) -> DataFrame:
    """Confirmed cases of each code's coming days, and of its last days as they would have been forecast.

    ``series`` has every day of each code. The level is the median of a week's
    counts, which a single correction or backlog doesn't move; its growth since
    an earlier week carries on, damped. Both forecasts of a series start from
    their own last known day, so a tested day never sees later counts. Missing
    counts are left out; a last week without any has level zero, and an earlier
    one without any gives no trend.
    """
    whole = Window.partitionBy("level", "code")
    days = series.select("level", "code", "date", "confirmed_cases", F.min("date").over(whole).alias("first"),
                         F.max("date").over(whole).alias("last"))
    recent = days.where(F.datediff("last", "date") < HORIZON + TREND_DAYS + 7)
    starts = F.inline(F.array(
        F.struct(F.lit(True).alias("tested"), F.greatest("first", F.date_sub("last", HORIZON)).alias("known")),
        F.struct(F.lit(False).alias("tested"), F.col("last").alias("known"))))
    age = F.datediff("known", "date")

    def week(youngest: int):
        return F.median(F.when(age.between(youngest, youngest + 6), F.col("confirmed_cases")))

    later = F.when(age < 0, F.struct((-age).alias("ahead"), "confirmed_cases"))
    levels = recent.select("*", starts).groupBy("level", "code", "last", "tested", "known").agg(
        F.greatest(F.coalesce(week(0), F.lit(0.0)), F.lit(0.0)).alias("now"), week(TREND_DAYS).alias("before"),
        F.map_from_entries(F.collect_list(later)).alias("counts"))
    growth = F.pow((F.col("now") + 1) / (F.greatest(F.coalesce("before", "now"), F.lit(0.0)) + 1), F.lit(7 / TREND_DAYS))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(HORIZON)))
    return levels.withColumn("growth", F.least(F.greatest(growth, F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH))) \
        .withColumn("ahead", ahead).where(~F.col("tested") | (F.col("ahead") <= F.datediff("last", "known"))).select(
        "level", "code", F.date_add("known", F.col("ahead")).alias("date"), "tested",
        F.try_element_at("counts", F.col("ahead")).alias("confirmed_cases"),
        (F.col("now") * F.pow("growth", F.lit(DAMPING) * (F.col("ahead") + 3) / 7)).alias("forecast"))


def forecast_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store two weeks of forecasts for every territory and state, tested on the last two; a rerun replaces them."""
    return Warehouse.for_input(spark, data_dir).save(forecasts(series_of(spark, data_dir)), NAMESPACE, "forecasts")


# ---------------------------------------------------------------------------
# Territories ahead of states
# ---------------------------------------------------------------------------


def leading_territories(series: DataFrame, longest_lead: int = LONGEST_LEAD, ranks: int = RANKS) -> DataFrame:
    """For every state, the territories whose weekly cases best match its own some weeks later.

    Weeks outside a territory's series count zero and so add nothing to the
    sums of a correlation: only weeks that both have are joined, and the number
    of weeks and the state's own sums come from the state alone. Sums are
    exact, so a side without any change is told for certain.
    """
    weeks = series.groupBy("level", "code", F.date_trunc("week", "date").cast("date").alias("week")).agg(
        F.coalesce(F.sum("confirmed_cases"), F.lit(0)).alias("cases"))
    states = weeks.where("level = 'state'").select(F.col("code").alias("state"), "week", F.col("cases").alias("y"))
    territories = weeks.where("level = 'territory'").select(
        F.col("code").alias("geo_id"), F.col("cases").alias("x"), "week",
        F.explode(F.sequence(F.lit(0), F.lit(longest_lead))).alias("lead_weeks")).withColumn(
        "week", F.date_add("week", F.col("lead_weeks") * 7))
    x, y = F.col("x"), F.col("y")
    own = states.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sums = states.join(territories, "week").groupBy("state", "geo_id", "lead_weeks").agg(
        F.sum(x).alias("sx"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")).join(own, "state")

    def spread(product: str, a: str, b: str):
        n, p, a, b = (F.col(c).cast("decimal(19,0)") for c in ("n", product, a, b))
        return (n * p - a * b).cast("double")

    both = F.sqrt(spread("sxx", "sx", "sx")) * F.sqrt(spread("syy", "sy", "sy"))
    matches = sums.select("state", "geo_id", "lead_weeks", F.round(F.try_divide(spread("sxy", "sx", "sy"), both), 6).alias("correlation"))
    best = matches.where("correlation is not null").groupBy("state", "geo_id").agg(
        F.max(F.struct("correlation", (-F.col("lead_weeks")).alias("sooner"))).alias("best"))
    order = Window.partitionBy("state").orderBy(F.desc("best.correlation"), "geo_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks).select(
        "state", "rank", "geo_id", (-F.col("best.sooner")).alias("lead_weeks"), "best.correlation")


def territories_ahead_of_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five territories whose epidemic ran most like each state's own, up to eight weeks ahead."""
    return leading_territories(series_of(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

FORECAST_DAILY_CASES_SQL = f"""
WITH series AS ({BUILD_DAILY_SERIES_SQL}),
ends AS (SELECT level, code, MIN(date) AS first, MAX(date) AS last FROM series GROUP BY ALL),
starts AS (SELECT *, true AS tested, greatest(first, last - {HORIZON})::DATE AS known FROM ends
           UNION ALL SELECT *, false, last FROM ends),
levels AS (
  SELECT s.*,
         greatest(0, coalesce((SELECT median(confirmed_cases) FROM series d WHERE d.level = s.level AND d.code = s.code
                               AND d.date BETWEEN known - 6 AND known), 0)) AS now,
         (SELECT median(confirmed_cases) FROM series d WHERE d.level = s.level AND d.code = s.code
          AND d.date BETWEEN known - {TREND_DAYS + 6} AND known - {TREND_DAYS}) AS before
  FROM starts s),
trends AS (
  SELECT *, CASE WHEN before IS NULL THEN 1 ELSE greatest({1 / MOST_GROWTH}, least({MOST_GROWTH},
              pow((now + 1) / (greatest(before, 0) + 1), {7 / TREND_DAYS}))) END AS growth
  FROM levels),
days AS (SELECT *, unnest(range(1, {HORIZON + 1})) AS ahead FROM trends)
SELECT t.level, t.code, (known + ahead::INT)::DATE AS date, tested, confirmed_cases,
       now * pow(growth, {DAMPING} * (ahead + 3) / 7) AS forecast
FROM days t LEFT JOIN (SELECT level, code, date, confirmed_cases FROM series) d
  ON d.level = t.level AND d.code = t.code AND d.date = t.known + t.ahead::INT
WHERE NOT tested OR known + ahead::INT <= last"""

TERRITORIES_AHEAD_OF_STATES_SQL = f"""
WITH weeks AS (
  SELECT level, code, date_trunc('week', date)::DATE AS week, coalesce(SUM(confirmed_cases), 0)::HUGEINT AS cases
  FROM ({BUILD_DAILY_SERIES_SQL}) GROUP BY ALL),
states AS (SELECT code AS state, week, cases AS y FROM weeks WHERE level = 'state'),
territories AS (SELECT DISTINCT code AS geo_id FROM weeks WHERE level = 'territory'),
pairs AS (
  SELECT state, t.geo_id, l.lead, y, coalesce(w.cases, 0) AS x
  FROM states CROSS JOIN territories t CROSS JOIN (SELECT unnest(range(0, {LONGEST_LEAD + 1}))::INT AS lead) l
  LEFT JOIN weeks w ON w.level = 'territory' AND w.code = t.geo_id AND w.week = states.week - 7 * l.lead),
matches AS (
  SELECT state, geo_id, lead, round((COUNT(*) * SUM(x * y) - SUM(x) * SUM(y))::DOUBLE
         / (sqrt((COUNT(*) * SUM(x * x) - SUM(x) * SUM(x))::DOUBLE) * sqrt((COUNT(*) * SUM(y * y) - SUM(y) * SUM(y))::DOUBLE)), 6) AS correlation
  FROM pairs GROUP BY ALL HAVING MIN(x) < MAX(x) AND MIN(y) < MAX(y)),
best AS (SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY state, geo_id ORDER BY correlation DESC, lead) = 1)
SELECT state, row_number() OVER o::INT AS rank, geo_id, lead AS lead_weeks, correlation
FROM best WINDOW o AS (PARTITION BY state ORDER BY correlation DESC, geo_id) QUALIFY row_number() OVER o <= {RANKS}"""
