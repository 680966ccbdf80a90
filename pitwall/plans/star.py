"""The star schema as one lazily built set of DataFrames.

``StarSchema`` stages raw tables on first use and builds dimensions and facts
from them. Nothing runs until an action; Catalyst sees the whole chain from
Parquet scan to fact, so unused columns and joins' unused sides are pruned.
The ``run_*`` functions build one model from a folder of raw tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import dimensions, facts, staging
from pitwall.sources.raw import RawTables, read_raw

CORE_TABLES = ("d_circuit", "d_constructor", "d_season", "d_race", "d_driver", "f_lap", "f_pitstop", "f_result")

# Core tables each core table reads (directly); staging inputs are not listed.
CORE_DEPENDENCIES = {
    "d_circuit": (),
    "d_constructor": (),
    "d_season": (),
    "d_race": (),
    "d_driver": (),
    "f_lap": ("d_race", "d_driver"),
    "f_pitstop": ("d_race", "d_driver"),
    "f_result": ("d_race", "d_circuit", "d_constructor", "d_driver"),
}


class StarSchema:
    """Staging models and core tables over a mapping of raw tables.

    ``raw`` maps raw table names to DataFrames (or is a ``RawTables``).
    ``core`` may supply already written core tables; facts then read those
    instead of recomputing the dimensions.
    """

    def __init__(self, raw, core: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.core = dict(core or {})
        self.replaced: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StarSchema":
        return cls(read_raw(spark, folder))

    def restricted(self, staged: dict[str, DataFrame]) -> "StarSchema":
        """The same star schema with some staged tables replaced, for example by a part of their rows."""
        part = StarSchema(self.raw, self.core)
        part.replaced = self.replaced | staged
        return part

    def staged(self, model: str) -> DataFrame:
        if model in self.replaced:
            return self.replaced[model]
        table, _ = staging.STAGING[model]
        return staging.stage(model, self.raw[table])

    def _core(self, name: str, build) -> DataFrame:
        if name not in self.core:
            self.core[name] = build()
        return self.core[name]

    @property
    def d_circuit(self) -> DataFrame:
        return self._core("d_circuit", lambda: dimensions.d_circuit(self.staged("stg_circuits")))

    @property
    def d_constructor(self) -> DataFrame:
        return self._core("d_constructor", lambda: dimensions.d_constructor(self.staged("stg_constructors")))

    @property
    def d_season(self) -> DataFrame:
        return self._core("d_season", lambda: dimensions.d_season(self.staged("stg_seasons")))

    @property
    def d_race(self) -> DataFrame:
        return self._core(
            "d_race", lambda: dimensions.d_race(self.staged("stg_races"), self.staged("stg_circuits"))
        )

    @property
    def d_driver(self) -> DataFrame:
        return self._core(
            "d_driver",
            lambda: dimensions.d_driver(
                self.staged("stg_drivers"), self.staged("stg_races"), self.staged("stg_results")
            ),
        )

    @property
    def f_lap(self) -> DataFrame:
        return self._core(
            "f_lap", lambda: facts.f_lap(self.staged("stg_lap_times"), self.d_race, self.d_driver)
        )

    @property
    def f_pitstop(self) -> DataFrame:
        return self._core(
            "f_pitstop", lambda: facts.f_pitstop(self.staged("stg_pit_stops"), self.d_race, self.d_driver)
        )

    @property
    def f_constructor_result(self) -> DataFrame:
        return self._core(
            "f_constructor_result",
            lambda: facts.f_constructor_result(
                self.staged("stg_constructor_results"), self.staged("stg_constructor_standings"), self.d_race, self.d_constructor
            ),
        )

    @property
    def f_result(self) -> DataFrame:
        return self._core(
            "f_result",
            lambda: facts.f_result(
                self.staged("stg_results"),
                self.staged("stg_status"),
                self.staged("stg_constructor_standings"),
                self.staged("stg_driver_standings"),
                self.staged("stg_qualifying"),
                self.d_race,
                self.d_circuit,
                self.d_constructor,
                self.d_driver,
            ),
        )

    def build(self, name: str) -> DataFrame:
        """A core table built anew, whether or not ``core`` supplies it."""
        self.core.pop(name, None)
        return getattr(self, name)

    def table(self, name: str) -> DataFrame:
        """A core table or staging model by name."""
        if name in staging.STAGING:
            return self.staged(name)
        if name in CORE_TABLES:
            return getattr(self, name)
        raise KeyError(name)


def _staged_run(model: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        table, _ = staging.STAGING[model]
        return staging.stage(model, read_raw(spark, folder)[table])

    run.__name__ = f"run_{model}"
    run.__doc__ = f"The staging model {model} over the raw tables of a folder."
    return run


run_stg_circuits = _staged_run("stg_circuits")
run_stg_constructor_standings = _staged_run("stg_constructor_standings")
run_stg_constructors = _staged_run("stg_constructors")
run_stg_driver_standings = _staged_run("stg_driver_standings")
run_stg_drivers = _staged_run("stg_drivers")
run_stg_lap_times = _staged_run("stg_lap_times")
run_stg_pit_stops = _staged_run("stg_pit_stops")
run_stg_qualifying = _staged_run("stg_qualifying")
run_stg_races = _staged_run("stg_races")
run_stg_results = _staged_run("stg_results")
run_stg_seasons = _staged_run("stg_seasons")
run_stg_status = _staged_run("stg_status")


def run_d_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Circuit dimension over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).d_circuit


def run_d_constructor(spark: SparkSession, folder: str) -> DataFrame:
    """Constructor dimension over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).d_constructor


def run_d_season(spark: SparkSession, folder: str) -> DataFrame:
    """Season dimension over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).d_season


def run_d_race(spark: SparkSession, folder: str) -> DataFrame:
    """Race calendar dimension over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).d_race


def run_d_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Driver dimension with career totals over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).d_driver


def run_f_lap(spark: SparkSession, folder: str) -> DataFrame:
    """Lap fact over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).f_lap


def run_f_pitstop(spark: SparkSession, folder: str) -> DataFrame:
    """Pit-stop fact over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).f_pitstop


def run_f_result(spark: SparkSession, folder: str) -> DataFrame:
    """Result fact over the raw tables of a folder."""
    return StarSchema.from_folder(spark, folder).f_result


__all__ = ["CORE_TABLES", "CORE_DEPENDENCIES", "StarSchema", "RawTables"]
