"""Facts of the star schema: laps, pit stops and results.

Facts keep every source row (repeats included) and look up refs and dates in
the dimensions with left joins; an unmatched lookup leaves NULLs and a
repeated lookup key multiplies rows. Keys are surrogate hashes of refs, so
two facts rows of unknown drivers in one race and lap share a key.

Spark broadcasts a lookup whose size in bytes is within
``spark.sql.autoBroadcastJoinThreshold`` and joins the others by sort-merge;
adaptive execution then splits the partition of a driver who is entered in
every race. Laps and pit stops are not sorted for the lookup of their
races and drivers. The two (race, driver) lookups are adjacent so they share
one shuffle of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import date_plus_time, millis_to_seconds, null_safe_flag, surrogate_key
from pitwall.operators.joins import lookup_join


def f_lap(stg_lap_times: DataFrame, d_race: DataFrame, d_driver: DataFrame) -> DataFrame:
    """Each lap with race and driver refs, keyed by hash of (race_ref, driver_ref, lap_number)."""
    j = lookup_join(stg_lap_times, d_race, {"raceid": "race_id"}, {"race_ref": "race_ref", "race_date": "race_date"}, sort=False)
    j = lookup_join(j, d_driver, {"driverid": "driver_id"}, {"driver_ref": "driver_ref"}, sort=False)
    return j.select(
        surrogate_key("race_ref", "driver_ref", "lap").alias("lap_ref"),
        "race_ref",
        "race_date",
        "driver_ref",
        F.col("lap").alias("lap_number"),
        "race_position",
        "lap_time",
        "lap_milliseconds",
    )


def f_pitstop(stg_pit_stops: DataFrame, d_race: DataFrame, d_driver: DataFrame) -> DataFrame:
    """Each pit stop with a zoneless timestamp (race date plus clock, no rollover) and seconds."""
    j = lookup_join(stg_pit_stops, d_race, {"raceid": "race_id"}, {"race_ref": "race_ref", "race_date": "race_date"}, sort=False)
    j = lookup_join(j, d_driver, {"driverid": "driver_id"}, {"driver_ref": "driver_ref"}, sort=False)
    return j.select(
        surrogate_key("race_ref", "driver_ref", "pitstop_number").alias("pitstop_ref"),
        "race_ref",
        "race_date",
        "driver_ref",
        "pitstop_number",
        F.col("lap").alias("lap_number"),
        date_plus_time("race_date", "pitstop_time").alias("pitstop_timestamp"),
        F.col("duration").alias("pitstop_duration"),
        millis_to_seconds("milliseconds").alias("pitstop_seconds"),
    )


def f_result(
    stg_results: DataFrame,
    stg_status: DataFrame,
    stg_constructor_standings: DataFrame,
    stg_driver_standings: DataFrame,
    stg_qualifying: DataFrame,
    d_race: DataFrame,
    d_circuit: DataFrame,
    d_constructor: DataFrame,
    d_driver: DataFrame,
) -> DataFrame:
    """Each result with status, fastest lap, qualifying and both season standings.

    Every lookup side is projected and renamed before joining, so columns that
    share a name across inputs (points, positiontext, driver_number, ...)
    never clash. ``driver_number`` is the result's car number.
    """
    r = stg_results
    # The two (race, driver) lookups are adjacent, so they share one shuffle of the results.
    j = lookup_join(r, stg_driver_standings, ["raceid", "driverid"], {
        "driver_season_points": "points", "driver_season_position": "driver_position",
        "driver_season_position_text": "positiontext", "driver_season_wins": "wins",
    })
    j = lookup_join(j, stg_qualifying, ["raceid", "driverid"], {
        "qualifying_position": "qualifying_position", "qualifying1_lap_time": "q1",
        "qualifying2_lap_time": "q2", "qualifying3_lap_time": "q3",
    })
    j = lookup_join(j, stg_constructor_standings, ["raceid", "constructorid"], {
        "constructor_season_points": "points", "constructor_season_position": "constructor_position",
        "constructor_season_position_text": "positiontext", "constructor_season_wins": "wins",
    })
    j = lookup_join(j, stg_status, "statusid", {"result_status": "status"})
    # Snowflake: the circuit is reached through the race, on its text ref.
    j = lookup_join(j, d_race, {"raceid": "race_id"}, {
        "race_ref": "race_ref", "race_date": "race_date", "_race_circuit_ref": "circuit_ref",
    })
    j = lookup_join(j, d_circuit, {"_race_circuit_ref": "circuit_ref"}, {"circuit_ref": "circuit_ref"})
    j = lookup_join(j, d_constructor, {"constructorid": "constructor_id"}, {"constructor_ref": "constructor_ref"})
    j = lookup_join(j, d_driver, {"driverid": "driver_id"}, {"driver_ref": "driver_ref"})
    return j.select(
        surrogate_key("race_ref", "driver_ref").alias("result_ref"),
        "race_date",
        "race_ref",
        "circuit_ref",
        "constructor_ref",
        "driver_ref",
        "driver_number",
        F.col("grid").alias("starting_position"),
        "result_position",
        F.col("positiontext").alias("result_position_text"),
        F.col("positionorder").alias("result_position_order"),
        F.col("points").alias("result_points"),
        "result_status",
        F.col("laps").alias("laps_completed"),
        F.col("time").alias("finishing_time"),
        F.col("milliseconds").alias("finishing_time_milliseconds"),
        null_safe_flag("fastestlap_rank", 1).alias("has_fastest_lap"),
        F.col("fastestlap").alias("fastest_lap_number"),
        F.col("fastestlap_rank").alias("fastest_lap_position"),
        F.col("fastestlaptime").alias("fastest_lap_time"),
        F.col("fastestlapspeed").alias("fastest_lap_avg_speed"),
        "qualifying_position",
        "qualifying1_lap_time",
        "qualifying2_lap_time",
        "qualifying3_lap_time",
        "driver_season_points",
        "driver_season_position",
        "driver_season_position_text",
        "driver_season_wins",
        "constructor_season_points",
        "constructor_season_position",
        "constructor_season_position_text",
        "constructor_season_wins",
    )


def f_constructor_result(
    stg_constructor_results: DataFrame, stg_constructor_standings: DataFrame, d_race: DataFrame, d_constructor: DataFrame
) -> DataFrame:
    """Each team's points and status in a race with its season standing, keyed by hash of (race_ref, constructor_ref)."""
    j = lookup_join(stg_constructor_results, stg_constructor_standings, ["raceid", "constructorid"], {
        "constructor_season_points": "points", "constructor_season_position": "constructor_position",
        "constructor_season_position_text": "positiontext", "constructor_season_wins": "wins",
    })
    j = lookup_join(j, d_race, {"raceid": "race_id"}, {"race_ref": "race_ref", "race_date": "race_date", "circuit_ref": "circuit_ref"})
    j = lookup_join(j, d_constructor, {"constructorid": "constructor_id"}, {"constructor_ref": "constructor_ref"})
    return j.select(
        surrogate_key("race_ref", "constructor_ref").alias("constructor_result_ref"),
        "race_date", "race_ref", "circuit_ref", "constructor_ref", "constructor_points", F.col("status").alias("constructor_status"),
        "constructor_season_points", "constructor_season_position", "constructor_season_position_text", "constructor_season_wins",
    )
