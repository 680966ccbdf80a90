"""Staging layer: one typed, renamed projection per raw table.

Each staging model is declared once as a column list. The same declaration
gives the DataFrame (``stage(...)``), the SQL of a persistent view
(``staging_sql(...)``) and the list of conversions a build depends on
(``converted_columns(...)``, used to validate raw data before a build).

Conversions are strict: NULL stays NULL and a non-NULL value that does not
convert fails the job, whatever the session's ANSI setting. Rows are never
filtered, trimmed or deduplicated here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pitwall.functions import quoted, strict_sql


@dataclass(frozen=True)
class StagedColumn:
    out: str
    src: str
    target: str | None = None  # Spark SQL type name, "time", or None to keep the raw value


def _c(out, src=None, target=None):
    return StagedColumn(out, src or out, target)


# Staging models: name -> (raw table, columns in output order).
STAGING = {
    "stg_circuits": ("circuits", [
        _c("circuitid"), _c("circuitref"), _c("circuit_name", "name"), _c("location"),
        _c("country"), _c("lat", target="double"), _c("lng", target="double"), _c("url"),
    ]),
    "stg_constructor_results": ("constructor_results", [
        _c("constructorresultsid"), _c("raceid"), _c("constructorid"),
        _c("constructor_points", "points"), _c("status"),
    ]),
    "stg_constructor_standings": ("constructor_standings", [
        _c("constructorstandingsid"), _c("raceid"), _c("constructorid"),
        _c("points", target="double"), _c("constructor_position", "position", "int"),
        _c("positiontext", target="string"), _c("wins", target="int"),
    ]),
    "stg_constructors": ("constructors", [
        _c("constructorid"), _c("constructorref"), _c("constructor_name", "name"),
        _c("nationality"), _c("url"),
    ]),
    "stg_driver_standings": ("driver_standings", [
        _c("driverstandingsid"), _c("raceid"), _c("driverid"), _c("points", target="double"),
        _c("driver_position", "position", "int"), _c("positiontext", target="string"),
        _c("wins", target="int"),
    ]),
    "stg_drivers": ("drivers", [
        _c("driverid"), _c("driverref"), _c("driver_number", "number", "int"), _c("code"),
        _c("forename"), _c("surname"), _c("dob", target="date"), _c("nationality"), _c("url"),
    ]),
    "stg_lap_times": ("lap_times", [
        _c("raceid"), _c("driverid"), _c("lap", target="int"),
        _c("race_position", "position", "int"), _c("lap_time", "time"),
        _c("lap_milliseconds", "milliseconds", "bigint"),
    ]),
    "stg_pit_stops": ("pit_stops", [
        _c("raceid"), _c("driverid"), _c("pitstop_number", "stop", "int"), _c("lap", target="int"),
        _c("pitstop_time", "time", "time"), _c("duration"), _c("milliseconds", target="bigint"),
    ]),
    "stg_qualifying": ("qualifying", [
        _c("qualifyid"), _c("raceid"), _c("driverid"), _c("constructorid"),
        _c("driver_number", "number", "int"), _c("qualifying_position", "position", "int"),
        _c("q1"), _c("q2"), _c("q3"),
    ]),
    "stg_races": ("races", [
        _c("raceid"), _c("season", "year", "int"), _c("round", target="int"), _c("circuitid"),
        _c("race_name", "name"), _c("race_date", "date", "date"), _c("race_time", "time", "time"),
        _c("url"),
        _c("fp1_date", target="date"), _c("fp1_time", target="time"),
        _c("fp2_date", target="date"), _c("fp2_time", target="time"),
        _c("fp3_date", target="date"), _c("fp3_time", target="time"),
        _c("quali_date", target="date"), _c("quali_time", target="time"),
        _c("sprint_date", target="date"), _c("sprint_time", target="time"),
    ]),
    "stg_results": ("results", [
        _c("resultid"), _c("raceid"), _c("driverid"), _c("constructorid"),
        _c("driver_number", "number", "int"), _c("grid", target="int"),
        _c("result_position", "position", "int"), _c("positiontext"),
        _c("positionorder", target="int"), _c("points", target="double"),
        _c("laps", target="int"), _c("time"), _c("milliseconds", target="bigint"),
        _c("fastestlap"), _c("fastestlap_rank", "rank", "int"), _c("fastestlaptime"),
        _c("fastestlapspeed", target="double"), _c("statusid"),
    ]),
    "stg_seasons": ("seasons", [_c("season", "year", "int"), _c("url")]),
    "stg_status": ("finish_status", [_c("statusid"), _c("status")]),
}

STAGING_MODELS = tuple(STAGING)

def _raw_types(schema: StructType) -> dict[str, str]:
    return {f.name.lower(): f.dataType.simpleString() for f in schema.fields}


def select_list(model: str, raw_schema: StructType) -> list[str]:
    """SQL select items of a staging model over a raw table with ``raw_schema``."""
    table, columns = STAGING[model]
    types = _raw_types(raw_schema)
    items = []
    for col in columns:
        raw_type = types.get(col.src.lower())
        if raw_type is None:
            raise ValueError(f"{table} has no column {col.src!r} needed by {model}")
        expr = strict_sql(quoted(col.src), raw_type, col.target or raw_type, f"{table}.{col.src}")
        items.append(f"{expr} AS {quoted(col.out)}")
    return items


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Apply staging model ``model`` to its raw table."""
    return raw.selectExpr(*select_list(model, raw.schema))


def staging_sql(model: str, raw_schema: StructType, source: str) -> str:
    """``SELECT`` text of a staging model over the table named ``source``."""
    return f"SELECT {', '.join(select_list(model, raw_schema))} FROM {source}"


def converted_columns(model: str, raw_schema: StructType) -> list[tuple[str, str, str]]:
    """(raw column, its type, target type) of each column that the model converts to another type."""
    _, columns = STAGING[model]
    types = _raw_types(raw_schema)
    found = [(c.src, types.get(c.src.lower()), c.target) for c in columns]
    return [c for c in found if c[2] is not None and c[1] != c[2]]


def stg_circuits(circuits: DataFrame) -> DataFrame:
    return stage("stg_circuits", circuits)


def stg_constructor_results(constructor_results: DataFrame) -> DataFrame:
    return stage("stg_constructor_results", constructor_results)


def stg_constructor_standings(constructor_standings: DataFrame) -> DataFrame:
    return stage("stg_constructor_standings", constructor_standings)


def stg_constructors(constructors: DataFrame) -> DataFrame:
    return stage("stg_constructors", constructors)


def stg_driver_standings(driver_standings: DataFrame) -> DataFrame:
    return stage("stg_driver_standings", driver_standings)


def stg_drivers(drivers: DataFrame) -> DataFrame:
    return stage("stg_drivers", drivers)


def stg_lap_times(lap_times: DataFrame) -> DataFrame:
    return stage("stg_lap_times", lap_times)


def stg_pit_stops(pit_stops: DataFrame) -> DataFrame:
    return stage("stg_pit_stops", pit_stops)


def stg_qualifying(qualifying: DataFrame) -> DataFrame:
    return stage("stg_qualifying", qualifying)


def stg_races(races: DataFrame) -> DataFrame:
    return stage("stg_races", races)


def stg_results(results: DataFrame) -> DataFrame:
    return stage("stg_results", results)


def stg_seasons(seasons: DataFrame) -> DataFrame:
    return stage("stg_seasons", seasons)


def stg_status(status: DataFrame) -> DataFrame:
    return stage("stg_status", status)
