"""Dimensions of the star schema: circuits, constructors, seasons, races, drivers.

Inputs are staging models (see ``pitwall.plans.staging``). Each function is a
pure DataFrame transform; writing and checking happen in the warehouse job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import coalesce_default, concat_skip_nulls, date_plus_time


def d_circuit(stg_circuits: DataFrame) -> DataFrame:
    """One row per circuit, attributes under ``circuit_*`` names."""
    c = stg_circuits
    return c.select(
        c.circuitid.alias("circuit_id"),
        c.circuitref.alias("circuit_ref"),
        c.circuit_name,
        c.location.alias("circuit_location"),
        c.country.alias("circuit_country"),
        c.url.alias("circuit_url"),
        c.lat.alias("circuit_latitude"),
        c.lng.alias("circuit_longitude"),
    )


def d_constructor(stg_constructors: DataFrame) -> DataFrame:
    """One row per team, attributes under ``constructor_*`` names."""
    c = stg_constructors
    return c.select(
        c.constructorid.alias("constructor_id"),
        c.constructorref.alias("constructor_ref"),
        c.constructor_name,
        c.nationality.alias("constructor_nationality"),
        c.url.alias("constructor_url"),
    )


def d_season(stg_seasons: DataFrame) -> DataFrame:
    """One row per season year with its URL."""
    return stg_seasons.select("season", F.col("url").alias("season_url"))


# Weekend sessions of d_race: (output prefix, staged date column, staged time column).
RACE_SESSIONS = (
    ("race", "race_date", "race_time"),
    ("fp1", "fp1_date", "fp1_time"),
    ("fp2", "fp2_date", "fp2_time"),
    ("fp3", "fp3_date", "fp3_time"),
    ("qualifying", "quali_date", "quali_time"),
    ("sprint", "sprint_date", "sprint_time"),
)


def d_race(stg_races: DataFrame, stg_circuits: DataFrame) -> DataFrame:
    """Race calendar: unpadded ``<season>-<round>`` key, circuit ref and session timestamps.

    Each ``*_timestamp`` is the session date at midnight plus its clock time,
    without a zone. A race whose circuit id matches no circuit keeps a NULL
    ``circuit_ref``; a circuit id held by several circuits repeats the race.
    """
    circuits = stg_circuits.select(
        F.col("circuitid").alias("_circuitid"), F.col("circuitref").alias("circuit_ref")
    )
    r = stg_races.join(circuits, stg_races.circuitid == circuits._circuitid, "left")
    sessions = []
    for prefix, date_col, time_col in RACE_SESSIONS:
        out_date = "race_date" if prefix == "race" else f"{prefix}_date"
        sessions.append(F.col(date_col).alias(out_date))
        sessions.append(date_plus_time(date_col, time_col).alias(f"{prefix}_timestamp"))
    return r.select(
        F.col("raceid").alias("race_id"),
        concat_skip_nulls("season", F.lit("-"), "round").alias("race_ref"),
        F.col("season").alias("race_season"),
        F.col("round").alias("race_round"),
        "circuit_ref",
        "race_name",
        F.col("url").alias("race_url"),
        *sessions,
    )


def career_totals(stg_results: DataFrame, stg_races: DataFrame) -> DataFrame:
    """Per driver: first and latest race date, distinct races, points and laps.

    Only results whose race exists count (inner join). Repeated entries in one
    race count once in ``career_races`` and add up in points and laps. The
    aggregation is partial per task before the shuffle, so a driver entered
    in every race costs no more than any other key.
    """
    races = stg_races.select(F.col("raceid").alias("_raceid"), "race_date")
    joined = stg_results.select("driverid", "raceid", "points", "laps").join(
        races, F.col("raceid") == F.col("_raceid"), "inner"
    )
    return joined.groupBy("driverid").agg(
        F.min("race_date").alias("first_race_date"),
        F.max("race_date").alias("most_recent_race_date"),
        F.count_distinct("raceid").alias("career_races"),
        F.sum("points").alias("career_points"),
        F.sum("laps").alias("career_laps"),
    )


def d_driver(stg_drivers: DataFrame, stg_races: DataFrame, stg_results: DataFrame) -> DataFrame:
    """One row per driver with full name and career totals (zeros without results)."""
    totals = career_totals(stg_results, stg_races).withColumnRenamed("driverid", "_driverid")
    d = stg_drivers.join(totals, stg_drivers.driverid == totals._driverid, "left")
    return d.select(
        F.col("driverid").alias("driver_id"),
        F.col("driverref").alias("driver_ref"),
        F.col("surname").alias("driver_second_name"),
        F.col("forename").alias("driver_first_name"),
        concat_skip_nulls("forename", F.lit(" "), "surname").alias("driver_full_name"),
        F.col("code").alias("driver_code"),
        "driver_number",
        F.col("dob").alias("driver_date_of_birth"),
        F.col("nationality").alias("driver_nationality"),
        F.col("url").alias("driver_url"),
        "first_race_date",
        "most_recent_race_date",
        coalesce_default("career_races", 0).cast("bigint").alias("career_races"),
        coalesce_default("career_points", 0.0).cast("double").alias("career_points"),
        coalesce_default("career_laps", 0).cast("bigint").alias("career_laps"),
    )
