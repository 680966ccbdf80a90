"""Brings the core tables up to date with a new snapshot by changing only what differs.

``refresh_incremental`` loads a snapshot's raw tables and compares them with the versions that the core tables were
last built from. Differences are found per race first (sums of hashes, so that no unchanged lap is shuffled) and then
per entry. They are carried along the joins and totals of the star schema: a changed driver reference reaches that
driver's laps, a changed result the driver's career totals. Only rows reached that way are built again, with the same
functions as in a full build, from the old and from the new snapshot; what differs between the two is applied to the
stored tables. Facts lie in partitions by season, and untouched seasons keep their files. All tables become current
in one release, so readers never see new dimensions with old facts, and a stopped run changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import surrogate_key
from pitwall.operators.changes import apply_row_changes, changed_keys, row_changes, rows_with
from pitwall.plans.star import CORE_TABLES, StarSchema
from pitwall.plans.warehouse import CORE_SCHEMA, CORE_WAVES, RAW_SCHEMA, load_raw_tables, parallel
from pitwall.session import cut_lineage
from pitwall.sources.raw import RAW_TABLES
from pitwall.sources.store import TableStore

FACTS = CORE_WAVES[1]
#: The partition column of stored facts, which readers do not get.
SEASON = "_season"


@dataclass
class TableChange:
    table: str
    row_count: int
    rows_added: int
    rows_removed: int


def race_season() -> Column:
    """The season in a fact's ``race_ref``: the number before the first hyphen, NULL without one."""
    return F.expr("try_cast(split_part(race_ref, '-', 1) AS int)")


#: The key of each fact and the columns that it is a hash of.
FACT_KEYS = {
    "f_lap": ("lap_ref", ("race_ref", "driver_ref", "lap_number")),
    "f_pitstop": ("pitstop_ref", ("race_ref", "driver_ref", "pitstop_number")),
    "f_result": ("result_ref", ("race_ref", "driver_ref")),
}


def by_season(table: str, fact: DataFrame, season: str = SEASON) -> DataFrame:
    """A fact with its season, its rows brought together by season in files of even size.

    Hashes do not compress and would be most of what is shuffled, so the key is worked out afterwards.
    """
    key, parts = FACT_KEYS[table]
    moved = fact.drop(key).withColumn(season, race_season()).hint("rebalance", season)
    return moved.withColumn(key, surrogate_key(*parts)).select(*fact.columns, season)


class SnapshotChanges:
    """Which entries of the staged tables differ between two snapshots, and which rows of each core table that reaches.

    ``old`` and ``new`` are star schemas over the raw tables of each snapshot; their core tables are the stored ones.
    """

    def __init__(self, old: StarSchema, new: StarSchema):
        self.old, self.new = old, new
        self._entries: dict[tuple, DataFrame] = {}
        #: What has changed in core tables so far, by name.
        self.changes: dict[str, DataFrame] = {}

    def staged(self, model: str, key: list[str], columns: list[str] | None = None) -> DataFrame:
        """Keys of a staged table whose rows differ in ``columns`` (by default all). Tables of races are compared by race first."""
        name = (model, *key, None, *(columns or []))
        if name not in self._entries:
            old, new = (s.staged(model).select(*(columns or ["*"])) for s in (self.old, self.new))
            if "raceid" in key and len(key) > 1:
                races = [({"raceid": "raceid"}, self.staged(model, ["raceid"], columns))]
                old, new = rows_with(old, races), rows_with(new, races)
            self._entries[name] = cut_lineage(changed_keys(old, new, key), "changed-keys")
        return self._entries[name]

    def core(self, table: str, key: str, columns: list[str]) -> DataFrame:
        """Keys of a core table whose rows changed in ``columns``."""
        changes = self.changes[table]
        old, new = (changes.where(side).select(key, *columns, F.abs("_more").alias("_times")) for side in (F.col("_more") < 0, F.col("_more") > 0))
        return changed_keys(old, new, [key])

    def _marks(self, table: str) -> dict[str, list[tuple[dict[str, str], DataFrame]]]:
        """For each staged table whose rows become rows of ``table``: the keys of those that may come out differently."""
        if table in ("d_circuit", "d_constructor", "d_season"):
            model, key = {"d_circuit": ("stg_circuits", "circuitid"), "d_constructor": ("stg_constructors", "constructorid"),
                          "d_season": ("stg_seasons", "season")}[table]
            return {model: [({key: key}, self.staged(model, [key]))]}
        if table == "d_race":
            circuits = self.staged("stg_circuits", ["circuitid"], ["circuitid", "circuitref"])
            return {"stg_races": [({"raceid": "raceid"}, self.staged("stg_races", ["raceid"])), ({"circuitid": "circuitid"}, circuits)]}
        if table == "d_driver":
            entries = self.staged("stg_results", ["raceid", "driverid"], ["raceid", "driverid", "points", "laps"])
            moved = [({"raceid": "raceid"}, self.staged("stg_races", ["raceid"], ["raceid", "race_date"]))]
            drivers = [self.staged("stg_drivers", ["driverid"]), entries.select("driverid")]
            drivers += [rows_with(s.staged("stg_results").select("raceid", "driverid"), moved).select("driverid") for s in (self.old, self.new)]
            marks = [({"driverid": "driverid"}, cut_lineage(drivers[0].unionAll(drivers[1]).unionAll(drivers[2]).unionAll(drivers[3]).distinct(), "changed-drivers"))]
            return {"stg_drivers": marks, "stg_results": marks}
        entry, team = ["raceid", "driverid"], ["raceid", "constructorid"]
        race_columns = ["race_ref", "race_date"] + (["circuit_ref"] if table == "f_result" else [])
        lookups = [({"raceid": "race_id"}, self.core("d_race", "race_id", race_columns)),
                   ({"driverid": "driver_id"}, self.core("d_driver", "driver_id", ["driver_ref"]))]
        source = {"f_lap": "stg_lap_times", "f_pitstop": "stg_pit_stops", "f_result": "stg_results"}[table]
        marks = [({k: k for k in entry}, self.staged(source, entry)), *lookups]
        if table == "f_result":
            marks += [({k: k for k in entry}, self.staged(model, entry)) for model in ("stg_driver_standings", "stg_qualifying")]
            marks.append(({k: k for k in team}, self.staged("stg_constructor_standings", team)))
            marks.append(({"statusid": "statusid"}, self.staged("stg_status", ["statusid"])))
            marks.append(({"constructorid": "constructor_id"}, self.core("d_constructor", "constructor_id", ["constructor_ref"])))
            circuits = [({"circuit_ref": "circuit_ref"}, self.core("d_circuit", "circuit_ref", []))]
            races = rows_with(self.old.d_race.select("race_id", "circuit_ref"), circuits).unionAll(rows_with(self.new.d_race.select("race_id", "circuit_ref"), circuits))
            marks.append(({"raceid": "race_id"}, races))
        return {source: marks}

    def find(self, table: str) -> DataFrame:
        """What changes in a core table: see :func:`pitwall.operators.changes.row_changes`."""
        marks, sides = self._marks(table), []
        for star in (self.old, self.new):
            parts = {model: rows_with(star.staged(model), m) for model, m in marks.items()}
            if table == "f_result":
                # The tables looked up by race are cut down to the races that are needed, instead of being joined whole.
                parts["stg_results"] = cut_lineage(parts["stg_results"], "changed-results")
                races = [({"raceid": "raceid"}, parts["stg_results"])]
                parts |= {model: rows_with(star.staged(model), races) for model in ("stg_driver_standings", "stg_qualifying", "stg_constructor_standings")}
            sides.append(star.restricted(parts).build(table))
        self.changes[table] = cut_lineage(row_changes(*sides), f"changes-{table}")
        return self.changes[table]


def _added_and_removed(changes: DataFrame) -> tuple[int, int]:
    more, nothing = F.col("_more"), F.lit(0)
    return tuple(changes.agg(*[F.coalesce(F.sum(F.greatest(side, nothing)), nothing) for side in (more, -more)]).first())


def _in_waves(store: TableStore, star: StarSchema, update, threads: int) -> tuple[dict[str, int], list[TableChange]]:
    """Run ``update`` for every core table, those of a wave together; the versions it wrote and what changed.

    ``star`` gets the tables of a wave as they are stored afterwards, for the next one to read.
    """
    versions, report = {}, []
    for wave in CORE_WAVES:
        for change, version in parallel(update, wave, threads):
            versions |= {change.table: version} if version else {}
            star.core[change.table] = store.read_table(CORE_SCHEMA, change.table, version=version)
            report.append(change)
    return versions, report


def build_in_full(store: TableStore, star: StarSchema, threads: int = 4) -> tuple[dict[str, int], list[TableChange]]:
    """Write every core table of ``star``, facts by season, without making them current; their versions and changes."""
    def build(table: str) -> tuple[TableChange, int]:
        before = store.read_table(CORE_SCHEMA, table) if store.exists(CORE_SCHEMA, table) else None
        fact, frame = table in FACTS, star.table(table)
        rows = store.write_table(by_season(table, frame) if fact else frame, CORE_SCHEMA, table, [SEASON] if fact else None, hidden=fact, hold=True)
        version = store.last_written(CORE_SCHEMA, table)
        changes = _added_and_removed(row_changes(before, store.read_table(CORE_SCHEMA, table, version=version))) if before else (rows, 0)
        return TableChange(table, rows, *changes), version

    return _in_waves(store, star, build, threads)


def update_in_part(store: TableStore, old: StarSchema, new: StarSchema, threads: int = 4) -> tuple[dict[str, int], list[TableChange]]:
    """Write what differs between two snapshots to the stored core tables, without making it current; versions and changes."""
    found = SnapshotChanges(old, new)

    def update(table: str) -> tuple[TableChange, int | None]:
        changes = found.find(table)
        added, removed = _added_and_removed(changes)
        if not added and not removed:
            return TableChange(table, store.row_count(CORE_SCHEMA, table), 0, 0), None
        if table in FACTS:
            changes = changes.withColumn(SEASON, race_season())
            seasons = [row[0] for row in changes.select(SEASON).distinct().collect()]
            touched = F.coalesce(F.col(SEASON).isin([s for s in seasons if s is not None]), F.lit(None in seasons))
            slices = store.read_table(CORE_SCHEMA, table, with_hidden=True).where(touched)
            rows = store.replace_slices(apply_row_changes(slices, changes).hint("rebalance", SEASON), CORE_SCHEMA, table, seasons, hold=True)
        else:
            rows = store.write_table(apply_row_changes(old.core[table], changes), CORE_SCHEMA, table, hold=True)
        return TableChange(table, rows, added, removed), store.last_written(CORE_SCHEMA, table)

    return _in_waves(store, new, update, threads)


def update_core_tables(store: TableStore, threads: int = 4) -> list[TableChange]:
    """Bring the core tables to the state of the raw tables; one entry per table.

    Without core tables that an earlier run of this job made, or after another job has replaced one, all are built in
    full. The versions of the raw tables that the core tables were built from must still be there.
    """
    raw_now = {t: store.current_version(RAW_SCHEMA, t) for t in RAW_TABLES}
    release = store.last_release(CORE_SCHEMA)
    built_from = release["notes"].get("built_from")
    new = StarSchema({t: store.read_table(RAW_SCHEMA, t) for t in RAW_TABLES})
    if not built_from or release["notes"]["core"] != release["tables"]:
        versions, report = build_in_full(store, new, threads)
    else:
        old_raw = {t: store.read_table(RAW_SCHEMA, t, version=built_from[t]) for t in RAW_TABLES}
        old = StarSchema(old_raw, {t: store.read_table(CORE_SCHEMA, t) for t in CORE_TABLES})
        versions, report = update_in_part(store, old, new, threads)
    store.release(CORE_SCHEMA, versions, {"built_from": raw_now, "core": release["tables"] | versions})
    return report


def refresh_incremental(store: TableStore, snapshot: dict[str, DataFrame], threads: int = 4) -> list[TableChange]:
    """Load the raw tables of a snapshot and bring the core tables to its state. Running it again changes nothing."""
    load_raw_tables(store, snapshot, threads=threads)
    return update_core_tables(store, threads)


def report_changes(store: TableStore, changes: list[TableChange]) -> DataFrame:
    """Per core table its rows afterwards and how many rows were added and removed; a changed row counts in both."""
    rows = [(c.table, c.row_count, c.rows_added, c.rows_removed) for c in changes]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint, rows_added bigint, rows_removed bigint")
