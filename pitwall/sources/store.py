"""Versioned Parquet table store with atomic replacement, views that outlive a session, and load metadata.

Layout under a root folder shared by the cluster::

    <root>/<schema>/<table>/v00000000000000000001/   Parquet data of version 1
    <root>/<schema>/<table>/slices/year=2021/_version=1/   the same for a partitioned table
    <root>/<schema>/<table>/_commits/00000000000000000001   written after version 1 is complete
    <root>/<schema>/_views/<view>.sql                 view definitions
    <root>/<schema>/_releases/00000000000000000001   versions of several tables that became current together

A commit marker holds the version's schema, partition columns, row count
and time, so data and metadata become current together, and partition
values are read back with the types they had. A table's current version is its highest committed one. A write goes to a
new version folder and commits only after Spark's job commit succeeded, so
readers see either the old or the new complete contents, never an empty or
partial table; a failed or stopped write leaves an uncommitted folder that
nobody reads. Commit markers are created, never overwritten, so commit
needs no atomic rename. One writer per table is assumed.

The marker of a partitioned table lists for each partition the version that wrote it, so a load that replaces some
partitions writes only these. A partition column may be left out of the table's own columns (``hidden``); it then only
decides where rows lie. Tables written with ``hold`` stay unread until ``release`` makes them current together.

Tables and views are registered in the session catalog as ``schema.name``,
for a table a view of its current version that is replaced in one step (or ``<namespace>_schema.name`` when the store has a namespace, which keeps
stores used side by side in one session apart); ``attach`` registers
everything again in a new session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import quoted
from pitwall.sources import fs

DEFAULT_SCHEMA = "public"
_WIDTH = 20
_VERSION = "_version"
#: The folder name that Spark gives to the partition of NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def schema_name(custom: str | None) -> str:
    """A given schema name trimmed of surrounding white space, else ``public``."""
    if custom is None or not custom.strip():
        return DEFAULT_SCHEMA
    return custom.strip()


class TableStore:
    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        #: Versions that this object has begun to write, by table.
        self._written: dict[tuple[str, str], list[int]] = {}

    def catalog_schema(self, schema: str) -> str:
        """The session-catalog database that holds this store's ``schema``."""
        return f"{self.namespace}_{schema}" if self.namespace else schema

    def catalog_name(self, schema: str, name: str) -> str:
        """Quoted ``database.name`` of a stored table or view in the session catalog."""
        return f"{quoted(self.catalog_schema(schema))}.{quoted(name)}"

    # ----- layout -------------------------------------------------------------------------
    def table_dir(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema}/{table}"

    def _commits(self, schema: str, table: str) -> str:
        return f"{self.table_dir(schema, table)}/_commits"

    def _numbers(self, folder: str) -> list[int]:
        return [int(n) for n in fs.list_names(self.spark, folder) if n.isdigit()]

    def _next_version(self, schema: str, table: str) -> int:
        """A number that no complete or stopped write has used."""
        folder = self.table_dir(schema, table)
        seen = [int(n[1:]) for n in fs.list_names(self.spark, folder) if n.startswith("v") and n[1:].isdigit()]
        for markers in ("_commits", "_held", "_started"):
            seen += self._numbers(f"{folder}/{markers}")
        return max(seen, default=0) + 1

    def current_version(self, schema: str, table: str) -> int | None:
        """The version that readers get: that of the last release which names the table, else the last committed one."""
        released = self.last_release(schema)["tables"].get(table)
        return released or max(self._numbers(self._commits(schema, table)), default=None)

    def _commit(self, schema: str, table: str, version: int | None = None) -> dict:
        """The marker of a complete version, by default the current one."""
        version = version or self.current_version(schema, table)
        if version is None:
            raise FileNotFoundError(f"table {schema}.{table} does not exist")
        name = f"{version:0{_WIDTH}d}"
        held = f"{self.table_dir(schema, table)}/_held/{name}"
        return json.loads(fs.read_text(self.spark, held if fs.exists(self.spark, held) else f"{self._commits(schema, table)}/{name}"))

    def partitioning(self, schema: str, table: str) -> list[str]:
        """The columns that a stored table is partitioned by."""
        return self._commit(schema, table)["partition_by"]

    def partitions(self, schema: str, table: str) -> dict[str, int]:
        """The partitions of a partitioned table by folder name, each with the version that wrote it."""
        return {name: version for name, (version, _) in self._commit(schema, table)["slices"].items()}

    def exists(self, schema: str, table: str) -> bool:
        return self.current_version(schema, table) is not None

    # ----- tables -------------------------------------------------------------------------
    def write_table(self, df: DataFrame, schema: str, table: str, partition_by: list[str] | None = None,
                    hidden: bool = False, hold: bool = False) -> int:
        """Write ``df`` as the new contents (data and schema) of ``schema.table``; returns its row count.

        With ``hidden``, readers do not get the partition columns. With ``hold``, they get the new contents only once
        :meth:`release` names this version. The row count is read back from the Parquet footers of the written files,
        which costs no second pass over the data.
        """
        return self._write(df, schema, table, partition_by or [], hidden, hold, kept={})["rows"]

    def replace_slices(self, df: DataFrame, schema: str, table: str, keys: list, hold: bool = False) -> int:
        """Put ``df`` in place of the partitions whose first column is one of ``keys``; returns the table's row count.

        ``df`` has the stored columns and the hidden ones. Other partitions keep their files. A row of another
        partition fails the load, as a repeated load would add it again.
        """
        commit = self._commit(schema, table)
        column = commit["partition_by"][0]
        names = {_NULL_PARTITION if k is None else str(k).lower() if isinstance(k, bool) else str(k) for k in keys}
        kept = {name: slice_ for name, slice_ in commit["slices"].items() if _partition_values(name)[0] not in names}
        key = F.col(quoted(column))
        inside = F.coalesce(key.cast("string"), F.lit(_NULL_PARTITION)).isin(sorted(names))
        outside = F.raise_error(F.concat(F.lit(f"new row outside the slice: {column} "), F.coalesce(key.cast("string"), F.lit("NULL"))))
        checked = df.withColumn(column, F.when(inside, key).otherwise(outside.cast(df.schema[column].dataType)))
        return self._write(checked, schema, table, commit["partition_by"], bool(commit["hidden"]), hold, kept)["rows"]

    def _write(self, df: DataFrame, schema: str, table: str, partition_by: list[str], hidden: bool, hold: bool, kept: dict) -> dict:
        folder, version = self.table_dir(schema, table), self._next_version(schema, table)
        self._written.setdefault((schema, table), []).append(version)
        shown = [f for f in df.schema.fields if not (hidden and f.name in partition_by)]
        marker = {"version": version, "partition_by": partition_by, "schema": T.StructType(shown).jsonValue(),
                  "hidden": T.StructType([f for f in df.schema.fields if f not in shown]).jsonValue() if hidden else None}
        if partition_by:
            fs.write_text(self.spark, f"{folder}/_started/{version:0{_WIDTH}d}", "")
            df.withColumn(_VERSION, F.lit(version)).write.option("compression", "zstd").mode("append").partitionBy(*partition_by, _VERSION).parquet(f"{folder}/slices")
            marker["slices"] = kept | self._written_slices(df, folder, partition_by, version)
            marker["rows"] = sum(rows for _, rows in marker["slices"].values())
        else:
            path = f"{folder}/v{version:0{_WIDTH}d}"
            df.write.option("compression", "zstd").mode("errorifexists").parquet(path)
            marker["rows"] = self.spark.read.schema(df.schema).parquet(path).count()
        marker["loaded_at"] = dt.datetime.now(dt.timezone.utc).isoformat()
        fs.write_text(self.spark, f"{folder}/{'_held' if hold else '_commits'}/{version:0{_WIDTH}d}", json.dumps(marker))
        if not hold:
            if table in self.last_release(schema)["tables"]:
                self.release(schema, {table: version})
            else:
                self._register_table(schema, table)
        return marker

    def _written_slices(self, df: DataFrame, folder: str, partition_by: list[str], version: int) -> dict[str, list[int]]:
        """The partitions that a version wrote, each with this version and its row count."""
        pattern = f"{folder}/slices/{'*/' * len(partition_by)}{_VERSION}={version}"
        names = ["/".join(path.split("/")[-1 - len(partition_by):-1]) for path in fs.glob(self.spark, pattern)]
        if not names:
            return {}
        written = self._read_slices(df.schema, folder, {name: (version, 0) for name in names})
        values = [F.coalesce(F.col(quoted(c)).cast("string"), F.lit(_NULL_PARTITION)).alias(f"_p{i}") for i, c in enumerate(partition_by)]
        rows = {tuple(row)[:-1]: row["count"] for row in written.groupBy(*values).count().collect()}
        return {name: [version, rows.get(tuple(_partition_values(name)), 0)] for name in names}

    def _read_slices(self, columns: T.StructType, folder: str, slices: dict) -> DataFrame:
        """The rows of the listed partitions, whichever version wrote each."""
        if not slices:
            return self.spark.createDataFrame([], columns)
        paths = [f"{folder}/slices/{name}/{_VERSION}={version}" for name, (version, _) in slices.items()]
        return self.spark.read.schema(columns).option("basePath", f"{folder}/slices").parquet(*paths)

    def read_table(self, schema: str, table: str, columns: list[str] | None = None, key_column: str | None = None,
                   keys: list | None = None, version: int | None = None, with_hidden: bool = False) -> DataFrame:
        """Contents of a table (by default the current ones), optionally some columns and the slice of listed keys.

        An empty key list gives no rows. With a partitioned table the key
        filter prunes partitions at the scan.
        """
        commit = self._commit(schema, table, version)
        stored = T.StructType.fromJson(commit["schema"])
        hidden = T.StructType.fromJson(commit["hidden"]) if commit.get("hidden") else T.StructType()
        folder = self.table_dir(schema, table)
        everything = T.StructType(stored.fields + hidden.fields)
        if "slices" in commit:
            df = self._read_slices(everything, folder, commit["slices"])
        else:
            df = self.spark.read.schema(everything).parquet(f"{folder}/v{commit['version']:0{_WIDTH}d}")
        if keys is not None:
            df = df.where(F.col(key_column).isin(list(keys))) if keys else df.where(F.lit(False))
        df = df.select([quoted(c) for c in (everything if with_hidden else stored).names])
        return df.select(*columns) if columns else df

    def row_count(self, schema: str, table: str) -> int:
        """The rows that a table holds, as recorded when they were written."""
        return self._commit(schema, table)["rows"]

    def last_written(self, schema: str, table: str) -> int:
        """The version that this object wrote last, held or not."""
        return self._written[schema, table][-1]

    # ----- releases -----------------------------------------------------------------------
    def last_release(self, schema: str) -> dict:
        """The last release of a schema: its number, the version of each table in it, and the notes left with it."""
        folder = f"{self.root}/{schema}/_releases"
        number = max(self._numbers(folder), default=0)
        return json.loads(fs.read_text(self.spark, f"{folder}/{number:0{_WIDTH}d}")) if number else {"number": 0, "tables": {}, "notes": {}}

    def release(self, schema: str, tables: dict[str, int], notes: dict | None = None) -> dict:
        """Make versions of several tables current in one step; tables that are not named stay as they are."""
        last = self.last_release(schema)
        new = {"number": last["number"] + 1, "tables": last["tables"] | tables, "notes": last["notes"] if notes is None else notes}
        fs.write_text(self.spark, f"{self.root}/{schema}/_releases/{new['number']:0{_WIDTH}d}", json.dumps(new))
        for table, version in new["tables"].items():
            if last["tables"].get(table) != version:
                self._register_table(schema, table)
        return new

    def create_table(self, df: DataFrame, schema: str, table: str, partition_by: list[str] | None = None) -> int:
        """First load: create the table from ``df``; an existing table is reloaded in full instead."""
        if self.exists(schema, table):
            return self.reload_table(df, schema, table)
        return self.write_table(df, schema, table, partition_by)

    def reload_table(self, df: DataFrame, schema: str, table: str, slice_column: str | None = None,
                     slice_keys: list | None = None) -> int:
        """Later load: replace the slice ``slice_column IN slice_keys`` (or everything) with ``df``.

        New columns are matched to the stored ones by name and cast to the
        stored types. Where the table is partitioned by the slice column, only
        the partitions of the slice are written; otherwise the stored rows
        outside the slice are copied. Running the same reload again gives the
        same table. A new row outside the slice would be added again by each
        run, so it fails the reload.
        """
        stored = self.read_table(schema, table)
        new = align_to(df, stored.schema)
        commit = self._commit(schema, table)
        if slice_column is None:
            return self.write_table(new, schema, table, commit["partition_by"])
        if commit["partition_by"][:1] == [slice_column] and "slices" in commit:
            return self.replace_slices(new, schema, table, list(slice_keys or []))
        key = F.col(quoted(slice_column))
        inside = F.coalesce(key.isin(list(slice_keys or [])), F.lit(False))
        outside = F.raise_error(F.concat(F.lit(f"new row outside the slice: {slice_column} "), F.coalesce(key.cast("string"), F.lit("NULL"))))
        checked = new.withColumn(slice_column, F.when(inside, key).otherwise(outside.cast(stored.schema[slice_column].dataType)))
        return self.write_table(stored.where(~inside).unionByName(checked), schema, table, commit["partition_by"])

    def _register_table(self, schema: str, table: str) -> None:
        """Make the view ``schema.table`` show the current version.

        The version itself is an external table with the saved schema, and
        the view is replaced in one step, so a stop never leaves the name
        missing. Entries of earlier versions are dropped afterwards; that
        keeps their files.
        """
        commit = self._commit(schema, table)
        stored, partitions = T.StructType.fromJson(commit["schema"]), commit["partition_by"]
        fields = stored.fields + (T.StructType.fromJson(commit["hidden"]).fields if commit.get("hidden") else [])
        folder, sliced = self.table_dir(schema, table), "slices" in commit
        path = f"{folder}/v{commit['version']:0{_WIDTH}d}"
        db, versioned = self.catalog_schema(schema), f"{table}__{hashlib.md5(path.encode()).hexdigest()}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(db)}")
        columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in fields)
        by = f"PARTITIONED BY ({', '.join(map(quoted, partitions))})" if partitions else ""
        name = self.catalog_name(schema, versioned)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {by} LOCATION '{f'{folder}/slices' if sliced else path}'")
        if sliced and commit["slices"]:
            specs = " ".join(_partition_spec(partitions, n, f"{folder}/slices/{n}/{_VERSION}={v}") for n, (v, _) in commit["slices"].items())
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        elif partitions and not sliced:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._register_view(schema, table, f"SELECT {', '.join(map(quoted, stored.names))} FROM {name}")
        for entry in self.spark.sql(f"SHOW TABLES IN {quoted(db)} LIKE '{table.lower()}__*'").collect():
            if entry.tableName != versioned.lower() and len(entry.tableName) == len(versioned):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(schema, entry.tableName)}")

    def remove_replaced(self) -> int:
        """Delete what this object has written and no reader gets any more; returns the number of folders.

        These are versions that later loads replaced and those of stopped
        loads. Versions from other runs stay. Safe to stop and run again.
        """
        removed = 0
        for (schema, table), versions in self._written.items():
            folder = self.table_dir(schema, table)
            commit = self._commit(schema, table) if self.exists(schema, table) else {"version": None, "partition_by": []}
            live = {f"{folder}/slices/{n}/{_VERSION}={v}" for n, (v, _) in commit.get("slices", {}).items()}
            live |= set() if live else {f"{folder}/v{commit['version']:0{_WIDTH}d}"} if commit["version"] else set()
            depth = "*/" * len(commit["partition_by"])
            for version in list(versions):
                whole = f"{folder}/v{version:0{_WIDTH}d}"
                slices = fs.glob(self.spark, f"{folder}/slices/{depth}{_VERSION}={version}") if depth else []
                paths = [p for p in [whole, *slices] if not any(p.endswith(kept) for kept in live)]
                removed += sum(fs.delete(self.spark, p) for p in paths)
                if version != commit["version"] and not any(v == version for v, _ in commit.get("slices", {}).values()):
                    versions.remove(version)
        return removed

    # ----- views --------------------------------------------------------------------------
    def create_view(self, schema: str, view: str, select_sql: str) -> None:
        """Publish ``select_sql`` as the view ``schema.view`` and keep its definition in the store."""
        fs.write_text(self.spark, f"{self.root}/{schema}/_views/{view}.sql", select_sql, overwrite=True)
        self._register_view(schema, view, select_sql)

    def _register_view(self, schema: str, view: str, select_sql: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self.catalog_schema(schema))}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(schema, view)} AS {select_sql}")

    def attach(self) -> list[str]:
        """Register every committed table, then every view, in this session's catalog."""
        registered = []
        for schema in fs.list_names(self.spark, self.root):
            if schema.startswith("_"):
                continue
            for table in fs.list_names(self.spark, f"{self.root}/{schema}"):
                if table.startswith("_"):
                    continue
                if self.exists(schema, table):
                    self._register_table(schema, table)
                    registered.append(f"{schema}.{table}")
        for schema in fs.list_names(self.spark, self.root):
            for view_file in fs.list_names(self.spark, f"{self.root}/{schema}/_views"):
                if view_file.endswith(".sql"):
                    view = view_file[:-4]
                    self._register_view(schema, view, fs.read_text(self.spark, f"{self.root}/{schema}/_views/{view_file}"))
                    registered.append(f"{schema}.{view}")
        return registered

    # ----- load metadata ------------------------------------------------------------------
    def load_metadata(self) -> DataFrame:
        """The current load of each table: its row count and time, and one row per column with its type."""
        rows = []
        for schema in fs.list_names(self.spark, self.root):
            for table in fs.list_names(self.spark, f"{self.root}/{schema}"):
                if table.startswith("_") or not self.exists(schema, table):
                    continue
                commit = self._commit(schema, table)
                rows += [
                    (schema, table, commit["version"], f.name, i + 1, f.dataType.simpleString(), commit["rows"], commit["loaded_at"])
                    for i, f in enumerate(T.StructType.fromJson(commit["schema"]).fields)
                ]
        return self.spark.createDataFrame(
            rows, "schema_name string, table_name string, version bigint, column_name string, position int, data_type string, "
            "row_count bigint, loaded_at string",
        )


def _partition_values(name: str) -> list[str]:
    """The values in a partition's folder name, as text."""
    return [unquote(part.split("=", 1)[1]) for part in name.split("/")]


def _partition_spec(columns: list[str], name: str, location: str) -> str:
    """How SQL adds a partition that lies in a folder of its own."""
    values = ["null" if v == _NULL_PARTITION else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in _partition_values(name)]
    spec = ", ".join(f"{quoted(c)} = {v}" for c, v in zip(columns, values))
    return f"PARTITION ({spec}) LOCATION '{location}'"


def align_to(df: DataFrame, stored: T.StructType) -> DataFrame:
    """Columns of ``df`` matched to ``stored`` by name (case-insensitive) and cast to the stored types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in stored.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(cols)
