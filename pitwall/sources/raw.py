"""Raw snapshot tables as delivered to the warehouse.

A raw folder holds one Parquet dataset per table, named after the table.
The status lookup is stored as ``finish_status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables that the star schema is built from, in load order.
RAW_TABLES = (
    "circuits",
    "finish_status",
    "seasons",
    "constructors",
    "drivers",
    "races",
    "results",
    "qualifying",
    "driver_standings",
    "constructor_standings",
    "lap_times",
    "pit_stops",
)

# All tables of a snapshot. Constructor results are staged but read by no core table, sprint results by no model.
SNAPSHOT_TABLES = (*RAW_TABLES, "constructor_results", "sprint_results")

# Declared raw schemas, in file column order. Clock and lap times stay text;
# staging converts them. ``circuits.alt`` is an extra column staging drops.
RAW_SCHEMAS = {
    "circuits": "circuitid bigint, circuitref string, name string, location string, "
    "country string, lat double, lng double, alt bigint, url string",
    "finish_status": "statusid bigint, status string",
    "seasons": "year bigint, url string",
    "constructors": "constructorid bigint, constructorref string, name string, "
    "nationality string, url string",
    "drivers": "driverid bigint, driverref string, number bigint, code string, forename string, "
    "surname string, dob date, nationality string, url string",
    "races": "raceid bigint, year bigint, round bigint, circuitid bigint, name string, date date, "
    "time string, url string, fp1_date date, fp1_time string, fp2_date date, fp2_time string, "
    "fp3_date date, fp3_time string, quali_date date, quali_time string, sprint_date date, "
    "sprint_time string",
    "results": "resultid bigint, raceid bigint, driverid bigint, constructorid bigint, "
    "number bigint, grid bigint, position bigint, positiontext string, positionorder bigint, "
    "points double, laps bigint, time string, milliseconds bigint, fastestlap bigint, "
    "rank bigint, fastestlaptime string, fastestlapspeed string, statusid bigint",
    "qualifying": "qualifyid bigint, raceid bigint, driverid bigint, constructorid bigint, "
    "number bigint, position bigint, q1 string, q2 string, q3 string",
    "driver_standings": "driverstandingsid bigint, raceid bigint, driverid bigint, points double, "
    "position bigint, positiontext string, wins bigint",
    "constructor_standings": "constructorstandingsid bigint, raceid bigint, constructorid bigint, "
    "points double, position bigint, positiontext string, wins bigint",
    "lap_times": "raceid bigint, driverid bigint, lap bigint, position bigint, time string, "
    "milliseconds bigint",
    "pit_stops": "raceid bigint, driverid bigint, stop bigint, lap bigint, time string, "
    "duration string, milliseconds bigint",
    "constructor_results": "constructorresultsid bigint, raceid bigint, constructorid bigint, points double, "
    "status string",
    "sprint_results": "resultid bigint, raceid bigint, driverid bigint, constructorid bigint, number bigint, "
    "grid bigint, position bigint, positiontext string, positionorder bigint, points double, laps bigint, "
    "time string, milliseconds bigint, fastestlap bigint, fastestlaptime string, statusid bigint",
}


class RawTables:
    """Lazy access to the raw tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def as_dict(self, names=RAW_TABLES) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    """Raw tables of ``folder``, read on first use."""
    return RawTables(spark, folder)
