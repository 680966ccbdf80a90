"""Driver graphs: teammate components, head-to-head PageRank and ratings apart from the car, from results of existing races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.effects import subject_effects
from pitwall.operators.graphs import connected_components, finishing_order_pagerank
from pitwall.plans.seasons import results_in_seasons
from pitwall.sources.raw import read_raw


def teammate_components(results: DataFrame, races: DataFrame) -> DataFrame:
    """Connected components of drivers linked by driving for one constructor in one season.

    Every driver with a result is a node; a driver without teammates is its
    own component. The component id is the smallest driver id in it.
    """
    rs = results_in_seasons(results.where(F.col("driverid").isNotNull()), races)
    memberships = rs.select("driverid", F.col("constructorid").alias("g_team"), F.col("season").alias("g_season"))
    teams = memberships.where(F.col("g_team").isNotNull())
    drivers = memberships.select("driverid").distinct()
    linked = connected_components(teams, "driverid", ["g_team", "g_season"])
    alone = drivers.join(linked, "driverid", "left_anti").select("driverid", F.col("driverid").alias("component"))
    return linked.unionByName(alone)


def head_to_head_pagerank(results: DataFrame, races: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of drivers over the beaten-by graph of classified finishes in each race."""
    rs = results_in_seasons(results, races).select("raceid", "driverid", "position")
    return finishing_order_pagerank(rs, damping)


def car_adjusted_driver_rating(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's expected finishing order in an average car: ``driverid, entries, linked_group, rating``, lower is better.

    A car is a constructor's in one season. Driver and car each add their share to ``positionorder``; the shares are
    learned from all results together, as drivers change cars and share them. Drivers whom no chain of shared cars links
    cannot be compared: ``linked_group`` is the smallest id among those who can.
    """
    rs = results_in_seasons(results, races).select("driverid", "constructorid", "season", "positionorder")
    return subject_effects(rs, "driverid", ["constructorid", "season"], "positionorder").withColumnRenamed("effect", "rating")


def run_teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Teammate components over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return teammate_components(raw["results"], raw["races"])


def run_head_to_head_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head PageRank over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return head_to_head_pagerank(raw["results"], raw["races"])


def run_car_adjusted_driver_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Driver ratings apart from the car over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return car_adjusted_driver_rating(raw["results"], raw["races"])
