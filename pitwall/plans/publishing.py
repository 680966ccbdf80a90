"""Load and publish jobs over a folder of raw tables, writing into a fresh store.

Each job writes under a new folder below the session's shared checkpoint
root (see ``pitwall.session.work_dir``) and returns what the store holds
afterwards, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.star import StarSchema
from pitwall.plans.warehouse import load_raw_tables
from pitwall.session import fresh_store
from pitwall.sources.raw import RAW_TABLES, read_raw
from pitwall.sources.store import TableStore, schema_name


def create_table(store: TableStore, df: DataFrame, schema: str, table: str) -> DataFrame:
    """First load of a raw table, read back as stored."""
    store.create_table(df, schema, table)
    return store.read_table(schema, table)


def read_races_by_year(store: TableStore, years=None, schema: str = "raw") -> DataFrame:
    """raceid, year, name of stored races in the listed years (all without a list, none for an empty list)."""
    return store.read_table(schema, "races", ["raceid", "year", "name"], key_column="year", keys=years)


def materialize_table(store: TableStore, df: DataFrame, table: str, schema: str | None = None) -> DataFrame:
    """Publish a model as a stored table under the trimmed schema name (default ``public``)."""
    name = schema_name(schema)
    rows = store.write_table(df, name, table)
    return store.spark.createDataFrame([(name, table, rows)], "schema_name string, table_name string, row_count bigint")


def loaded_table_metadata(store: TableStore) -> DataFrame:
    """Row count and column names and types recorded with each table's current load."""
    return store.load_metadata().select("table_name", "column_name", "position", "data_type", "row_count")


def run_create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the raw results table in a new store and read it back."""
    store = fresh_store(spark, "create_table")
    return create_table(store, read_raw(spark, folder)["results"], "raw", "results")


def run_read_table(spark: SparkSession, folder: str, years=None) -> DataFrame:
    """Store races partitioned by year, then read a slice of years (all by default)."""
    store = fresh_store(spark, "read_table")
    store.write_table(read_raw(spark, folder)["races"], "raw", "races", partition_by=["year"])
    return read_races_by_year(store, years)


def run_materialize_table(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Publish the driver dimension as a stored table."""
    store = fresh_store(spark, "materialize_table")
    return materialize_table(store, StarSchema.from_folder(spark, folder).d_driver, "d_driver", schema)


def run_load_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw table into a new store and report what each load recorded."""
    store = fresh_store(spark, "load_metadata")
    load_raw_tables(store, read_raw(spark, folder).as_dict(RAW_TABLES))
    return loaded_table_metadata(store)


def materialize_views(store: TableStore, schema: str | None = None, sources: dict[str, str] | None = None,
                      raw_schema: str = "raw") -> DataFrame:
    """Publish every staging model as a view under the trimmed schema name (default ``public``).

    Returns schema_name, view_name and the rows read through each view.
    """
    from pitwall.plans.warehouse import publish_staging_views

    name = schema_name(schema)
    runs = publish_staging_views(store, raw_schema, name, sources=sources)
    failed = [r for r in runs if r.status != "pass"]
    if failed:
        raise RuntimeError(f"could not publish {[(r.model, r.error) for r in failed]}")
    return store.spark.createDataFrame(
        [(name, r.model, r.row_count) for r in runs], "schema_name string, view_name string, row_count bigint"
    )


def merge_by_key(store: TableStore, schema: str, table: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge a batch of corrected and new rows into a stored table by key; rerunning changes nothing."""
    from pitwall.operators.changes import upsert_by_key

    store.write_table(upsert_by_key(store.read_table(schema, table), batch, key), schema, table,
                      store.partitioning(schema, table))
    return store.read_table(schema, table)


def run_f_constructor_result(spark: SparkSession, folder: str) -> DataFrame:
    """Write the constructor result fact as a core table, and read it back."""
    store = fresh_store(spark, "f_constructor_result")
    return create_table(store, StarSchema.from_folder(spark, folder).f_constructor_result, "core", "f_constructor_result")
