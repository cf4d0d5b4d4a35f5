"""Types of SA facilities, found from the services they offer, and their share of each wave."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.plans.facilities import NAMESPACE
from wavelake.plans.panel import SERVICES, panel_of
from wavelake.sources.warehouse import Warehouse

GROUPS = 6
STARTS = 4
"""Clusterings tried from different starting centres; the tightest one counts."""


def _clustered(profiles: DataFrame, services: list[str], groups: int) -> DataFrame:
    flags = [F.array_contains("services_offered", s).cast("double").alias(s) for s in services]
    # one ordered partition: starting centres are drawn in row order, so a rerun draws the same;
    # a shuffle brings the profiles there, so that they are still counted in many tasks
    points = VectorAssembler(inputCols=services, outputCol="_point").transform(
        profiles.select("*", *flags).repartition(1).sortWithinPartitions("services_offered")).cache()
    try:
        fits = [KMeans(k=groups, seed=seed, maxIter=200, tol=0.0, featuresCol="_point", predictionCol="_cluster",
                       weightCol="facilities").fit(points) for seed in range(STARTS)]
        filled = [sum(size > 0 for size in fit.summary.clusterSizes) for fit in fits]
        best = min(range(STARTS), key=lambda n: (-filled[n], fits[n].summary.trainingCost))
        return fits[best].transform(points).select("services_offered", "facilities", "_cluster")
    finally:
        points.unpersist()


def profile_groups(facilities: DataFrame, services: list[str], groups: int = GROUPS) -> DataFrame:
    """services_offered and facility_group: similar profiles share a group, the largest group is 1.

    ``facilities`` has one row per facility with its ordered ``services_offered``.
    Equal profiles are counted first and clustered by weight, so clustering
    works on at most two to the power of the number of services rows, however
    many facilities there are. With no more profiles than groups each profile
    is a group.
    """
    profiles = facilities.groupBy("services_offered").agg(F.count(F.lit(1)).alias("facilities"))
    if len(profiles.take(groups + 1)) > groups:
        clustered = _clustered(profiles, services, groups)
    else:
        clustered = profiles.withColumn("_cluster", F.col("services_offered"))
    cluster = Window.partitionBy("_cluster")
    sized = clustered.select("services_offered", F.sum("facilities").over(cluster).alias("_size"),
                             F.min("services_offered").over(cluster).alias("_first"))
    return sized.select("services_offered", F.dense_rank().over(Window.orderBy(F.desc("_size"), "_first")).alias("facility_group"))


def group_trends(grouped: DataFrame, services: list[str]) -> DataFrame:
    """Per group and wave: facilities, their share of the wave, and the share of them offering each service."""
    counts = grouped.groupBy("facility_group", "wave_year").agg(
        F.count(F.lit(1)).alias("facilities"),
        *[F.avg(F.array_contains("services_offered", s).cast("int")).alias(f"share_{s}") for s in services])
    return counts.withColumn("share_of_wave", F.col("facilities") / F.sum("facilities").over(Window.partitionBy("wave_year")))


def group_sa_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each SA facility's group, and how the groups change over the waves; a rerun replaces both."""
    wh, services = Warehouse.for_input(spark, data_dir), SERVICES["SA"]
    facilities = wh.save(panel_of(spark, data_dir).where("survey = 'SA'").select("wave_year", "source_id", "services_offered"),
                         NAMESPACE, "sa_profiles")
    grouped = wh.save(facilities.join(profile_groups(facilities, services), "services_offered"), NAMESPACE, "sa_groups")
    wh.save(group_trends(grouped, services), NAMESPACE, "sa_group_trends")
    return grouped.select("wave_year", "source_id", "facility_group")
