"""Warehouse jobs: ingest a snapshot, publish staging views, build and check the star schema.

``build_warehouse`` publishes the 13 staging views, then writes the 8 core
tables in dependency order, checking each one as soon as it is written.
A table that fails a check is kept and everything that reads it,
directly or through others, is skipped; a table whose build fails keeps its
previous version (see ``TableStore``) and its dependents are skipped too.
Independent models run as concurrent Spark jobs.

The new tables become current together, at the end, so that readers never see
a new dimension with an old fact. Where a fact had to stay as it was, the new
dimensions it reads wait as well, until a later build can replace all of them.

``ingest_snapshot`` lands the CSV members of snapshot archives and loads
the selected raw tables; ``refresh_warehouse`` does both in one application.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import checks as chk
from pitwall.plans import dimensions, facts, staging
from pitwall.plans.star import CORE_DEPENDENCIES, CORE_TABLES
from pitwall.sources import fs, zipped
from pitwall.sources.csv import csv_scan, read_inferred
from pitwall.sources.raw import RAW_SCHEMAS, SNAPSHOT_TABLES
from pitwall.sources.store import TableStore

RAW_SCHEMA = "raw"
STAGE_SCHEMA = "stage"
CORE_SCHEMA = "core"

# CSV member that carries each raw table inside a snapshot archive.
SNAPSHOT_MEMBERS = {t: f"{t}.csv" for t in RAW_SCHEMAS} | {"finish_status": "status.csv"}

# Core tables that can be built together, in order.
CORE_WAVES = (("d_circuit", "d_constructor", "d_season", "d_race", "d_driver"), ("f_lap", "f_pitstop", "f_result"))

REPORT_SCHEMA = "model string, kind string, status string, row_count bigint"


@dataclass
class ModelRun:
    model: str
    kind: str
    status: str
    row_count: int | None = None
    error: str | None = None


def parallel(fn, items, threads: int):
    """``fn`` of each item, in order, on up to ``threads`` threads, so that small Spark jobs run side by side."""
    items = list(items)
    if threads <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(fn, items))


def publish_staging_views(store: TableStore, raw_schema: str = RAW_SCHEMA, stage_schema: str = STAGE_SCHEMA,
                          models=staging.STAGING_MODELS, sources: dict[str, str] | None = None,
                          threads: int = 4) -> list[ModelRun]:
    """Publish each staging model as ``stage_schema.<model>`` and count rows through it.

    ``sources`` may name the relation to read per raw table (a catalog table
    or ``parquet.`path```); by default it is ``raw_schema.<table>``.
    """
    spark = store.spark

    def one(model: str) -> ModelRun:
        table, _ = staging.STAGING[model]
        relation = (sources or {}).get(table, store.catalog_name(raw_schema, table))
        try:
            schema = spark.sql(f"SELECT * FROM {relation}").schema
            store.create_view(stage_schema, model, staging.staging_sql(model, schema, relation))
            rows = spark.table(store.catalog_name(stage_schema, model)).count()
            return ModelRun(model, "view", "pass", rows)
        except Exception as exc:
            return ModelRun(model, "view", "error", None, str(exc)[:500])

    return parallel(one, models, threads)


def _core_frame(name: str, store: TableStore, stage_schema: str, core_schema: str, versions: dict[str, int]) -> DataFrame:
    """A core table's rows, from the staging views and the given versions of other core tables (else the current ones)."""
    spark = store.spark

    def stg(model: str) -> DataFrame:
        return spark.table(store.catalog_name(stage_schema, model))

    def core(table: str) -> DataFrame:
        return store.read_table(core_schema, table, version=versions.get(table))

    if name == "d_circuit":
        return dimensions.d_circuit(stg("stg_circuits"))
    if name == "d_constructor":
        return dimensions.d_constructor(stg("stg_constructors"))
    if name == "d_season":
        return dimensions.d_season(stg("stg_seasons"))
    if name == "d_race":
        return dimensions.d_race(stg("stg_races"), stg("stg_circuits"))
    if name == "d_driver":
        return dimensions.d_driver(stg("stg_drivers"), stg("stg_races"), stg("stg_results"))
    if name == "f_lap":
        return facts.f_lap(stg("stg_lap_times"), core("d_race"), core("d_driver"))
    if name == "f_pitstop":
        return facts.f_pitstop(stg("stg_pit_stops"), core("d_race"), core("d_driver"))
    if name == "f_result":
        return facts.f_result(
            stg("stg_results"), stg("stg_status"), stg("stg_constructor_standings"),
            stg("stg_driver_standings"), stg("stg_qualifying"), core("d_race"), core("d_circuit"),
            core("d_constructor"), core("d_driver"),
        )
    raise KeyError(name)


def check_table(store: TableStore, table: str, core_schema: str = CORE_SCHEMA, versions: dict[str, int] | None = None) -> DataFrame:
    """The declared checks of one written core table, read back from the store in the given versions (else the current ones)."""
    mine = chk.checks_of(table)
    needed = {table} | {c.parent for c in mine if c.parent}
    tables = {t: store.read_table(core_schema, t, version=(versions or {}).get(t)) for t in needed}
    return chk.check_report(tables, mine)


def _staging_inputs(model: str) -> list[str]:
    """Staging models a core table reads."""
    inputs = {
        "d_circuit": ["stg_circuits"], "d_constructor": ["stg_constructors"], "d_season": ["stg_seasons"],
        "d_race": ["stg_races", "stg_circuits"], "d_driver": ["stg_drivers", "stg_races", "stg_results"],
        "f_lap": ["stg_lap_times"], "f_pitstop": ["stg_pit_stops"],
        "f_result": ["stg_results", "stg_status", "stg_constructor_standings", "stg_driver_standings", "stg_qualifying"],
    }
    return inputs[model]


def releasable(written: set[str], existing: set[str]) -> set[str]:
    """The new core tables that can become current without an old one beside them that reads them, or that they should not read.

    ``existing`` are the tables to be replaced that readers have now; those that are not replaced after all stay old.
    """
    ready = set(written)
    while waiting := {
        t for t in ready
        if any(t in CORE_DEPENDENCIES[old] for old in existing - ready) or any(d in written - ready for d in CORE_DEPENDENCIES[t])
    }:
        ready -= waiting
    return ready


def build_core_tables(store: TableStore, run_checks: bool, stage_schema: str = STAGE_SCHEMA,
                      core_schema: str = CORE_SCHEMA, upstream: dict[str, str] | None = None,
                      threads: int = 4, models=CORE_TABLES) -> list[ModelRun]:
    """Write the core tables in ``models`` wave by wave; check each after writing unless ``run_checks`` is False.

    What can stand together becomes current in one release at the end: see :func:`releasable`.
    """
    status = dict(upstream or {})
    runs: dict[str, ModelRun] = {}
    versions: dict[str, int] = {}
    for wave in CORE_WAVES:
        def one(name: str) -> ModelRun:
            blockers = [d for d in (*CORE_DEPENDENCIES[name], *_staging_inputs(name)) if status.get(d) in ("fail", "skip", "error")]
            if blockers:
                return ModelRun(name, "table", "skip", None, f"upstream {blockers}")
            try:
                rows = store.write_table(_core_frame(name, store, stage_schema, core_schema, versions), core_schema, name, hold=True)
                versions[name] = store.last_written(core_schema, name)
            except Exception as exc:
                return ModelRun(name, "table", "error", None, str(exc)[:500])
            if not run_checks:
                return ModelRun(name, "table", "pass", rows)
            failed = check_table(store, name, core_schema, versions).where(~F.col("passed")).count()
            return ModelRun(name, "table", "fail" if failed else "pass", rows)

        for run in parallel(one, [name for name in wave if name in models], threads):
            runs[run.model] = run
            status[run.model] = run.status
    if ready := releasable(set(versions), {t for t in models if store.exists(core_schema, t)}):
        store.release(core_schema, {t: versions[t] for t in ready})
    return [runs[n] for n in CORE_TABLES if n in runs]


def build_warehouse(store: TableStore, run_checks: bool = True, raw_schema: str = RAW_SCHEMA,
                    stage_schema: str = STAGE_SCHEMA, core_schema: str = CORE_SCHEMA,
                    sources: dict[str, str] | None = None, threads: int = 4) -> list[ModelRun]:
    """Publish the staging views and build (and check) the core tables; one entry per model."""
    views = publish_staging_views(store, raw_schema, stage_schema, sources=sources, threads=threads)
    upstream = {v.model: v.status for v in views}
    tables = build_core_tables(store, run_checks, stage_schema, core_schema, upstream, threads)
    return views + tables


def report(spark: SparkSession, runs: list[ModelRun], with_status: bool = True) -> DataFrame:
    """The per-model outcome as a DataFrame (one row per model)."""
    rows = [(r.model, r.kind, r.status, r.row_count) for r in runs]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    return df if with_status else df.drop("status")


def load_raw_tables(store: TableStore, tables: dict[str, DataFrame], raw_schema: str = RAW_SCHEMA,
                    threads: int = 4) -> dict[str, int]:
    """Write raw tables from DataFrames in place of earlier loads; returns row counts."""
    names = list(tables)
    counts = parallel(lambda n: store.write_table(tables[n], raw_schema, n), names, threads)
    return dict(zip(names, counts))


def ingest_snapshot(store: TableStore, archives, landing: str, tables=None, raw_schema: str = RAW_SCHEMA,
                    members: dict[str, str] | None = None, threads: int = 4) -> dict[str, int]:
    """Load the selected raw tables (default all) from the CSV members of snapshot archives.

    All selected members of all archives are landed in one distributed job;
    a selected member missing from any archive fails the load before any
    table is replaced. Unselected tables are not touched; a table without a
    declared schema is loaded with detected column types. Landed files are
    removed once their tables are loaded.
    """
    spark = store.spark
    selected = list(tables) if tables else list(SNAPSHOT_TABLES)
    members = {**SNAPSHOT_MEMBERS, **{t: f"{t}.csv" for t in selected if t not in SNAPSHOT_MEMBERS}, **(members or {})}
    wanted = [members[t] for t in selected]
    landed = zipped.land_members(spark, archives, wanted, landing).collect()
    zipped.require_members(landed, wanted)
    files = {m: sorted(r.landed for r in landed if r.member == m) for m in wanted}
    frames = {
        t: csv_scan(spark, files[members[t]], RAW_SCHEMAS[t])
        if t in RAW_SCHEMAS else read_inferred(spark, files[members[t]])
        for t in selected
    }
    counts = load_raw_tables(store, frames, raw_schema, threads)
    for row in landed:
        fs.delete(spark, row.landed)
    return counts


def dependents(tables) -> list[str]:
    """The staging views and core tables that read one of the raw ``tables``, directly or through others."""
    found = [model for model in staging.STAGING_MODELS if staging.STAGING[model][0] in tables]
    for name in (name for wave in CORE_WAVES for name in wave):
        if any(model in found for model in (*_staging_inputs(name), *CORE_DEPENDENCIES[name])):
            found.append(name)
    return found


def refresh_selected(store: TableStore, archives, landing: str, tables, run_checks: bool = True, threads: int = 4) -> list[ModelRun]:
    """Load the chosen raw tables, then rebuild and check only the views and core tables that depend on them."""
    ingest_snapshot(store, archives, landing, tables, threads=threads)
    models = dependents(tables)
    views = publish_staging_views(store, models=[m for m in models if m in staging.STAGING], threads=threads)
    upstream = {v.model: v.status for v in views}
    return views + build_core_tables(store, run_checks, upstream=upstream, threads=threads, models=models)


def report_selected(store: TableStore, runs: list[ModelRun]) -> DataFrame:
    """Every view and core table with whether it was selected, how its rebuild went, and the rows it holds now."""
    done = {run.model: run for run in runs}
    rows = []
    for model in (*staging.STAGING_MODELS, *CORE_TABLES):
        view = model in staging.STAGING
        held = store.spark.table(store.catalog_name(STAGE_SCHEMA if view else CORE_SCHEMA, model)).count()
        rows.append((model, "view" if view else "table", model in done, done[model].status if model in done else None, held))
    return store.spark.createDataFrame(rows, "model string, kind string, selected boolean, status string, row_count bigint")


def refresh_warehouse(store: TableStore, archives, landing: str, tables=None, run_checks: bool = True,
                      threads: int = 4) -> list[ModelRun]:
    """Daily full refresh: load the snapshot's raw tables, then rebuild and check everything downstream."""
    ingest_snapshot(store, archives, landing, tables, threads=threads)
    return build_warehouse(store, run_checks, threads=threads)
