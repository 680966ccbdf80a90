"""Keeps every state of a table's rows across daily snapshots, with the dates it held.

A reload replaces what a table held the day before. A history keeps one row for each unbroken run of snapshots that hold
the same row: ``valid_from`` is the date of the first of them, ``valid_to`` that of the first snapshot in which the row
differs or is missing, NULL while the last one has it. The rows of day D are those with ``valid_from <= D`` and
``valid_to`` NULL or later.

Stored rows lie in partitions by ``valid_to``. A new snapshot is compared with the open rows only, and writes these and
the ones it ends; what ended earlier is neither read nor written. Each history's last date is part of the release that
makes its rows current, so a stopped run changes nothing and can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.changes import row_changes
from pitwall.session import cut_lineage
from pitwall.sources.store import TableStore

HISTORY_SCHEMA = "history"
#: The partition column, which readers do not get: the same date as ``valid_to``.
ENDED = "_ended"


def _next_states(held: DataFrame, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """The open rows before ``day`` and the rows of its snapshot, each once with its dates."""
    columns = snapshot.columns
    today = F.lit(day)
    known = held.select(*columns, "valid_from", F.lit(True).alias("_held"), F.lit(False).alias("_now"))
    now = snapshot.select(*columns, today.alias("valid_from"), F.lit(False).alias("_held"), F.lit(True).alias("_now"))
    states = known.unionAll(now).groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_now").alias("_now"))
    return states.withColumn("valid_to", F.when(~F.col("_now"), today)).drop("_now")


def extend_history(store: TableStore, table: str, snapshot: DataFrame, day: dt.date) -> bool:
    """Add the snapshot of ``day`` to the history of ``table``; whether that changed any row.

    The columns must be those of earlier snapshots. Rows are compared in all of them, NULL equal to NULL and text
    exactly; equal rows of a snapshot count as one. A snapshot may be loaded again, also with other rows, as long as no
    later one has been; an earlier date is an error, as the history between would be unknown.
    """
    release = store.last_release(HISTORY_SCHEMA)
    if table not in release["tables"]:
        first = snapshot.distinct().select("*", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        store.write_table(first.withColumn(ENDED, F.col("valid_to")), HISTORY_SCHEMA, table, [ENDED], hidden=True, hold=True)
        _release(store, table, day)
        return True
    last = dt.date.fromisoformat(release["notes"][table])
    if day < last:
        raise ValueError(f"{table}: the history already has the snapshot of {last}, so that of {day} comes too late")
    history = store.read_table(HISTORY_SCHEMA, table, with_hidden=True)
    if sorted(snapshot.columns) != sorted(set(history.columns) - {"valid_from", "valid_to", ENDED}):
        raise ValueError(f"{table}: the snapshot of {day} has other columns than earlier ones: {snapshot.columns}")
    # Where this day was loaded before, what it ended is open again, and what it began is left out.
    stored = history.where(F.col(ENDED).isNull() | (F.col(ENDED) == F.lit(day))).drop(ENDED)
    rows = snapshot.select([F.col(c).cast(history.schema[c].dataType).alias(c) for c in history.columns if c in snapshot.columns])
    states = cut_lineage(_next_states(stored.where(F.col("valid_from") < F.lit(day)), rows, day).select(stored.columns), "history")
    changed = not row_changes(stored, states).isEmpty()
    if changed:
        store.replace_slices(states.withColumn(ENDED, F.col("valid_to")), HISTORY_SCHEMA, table, [None, day], hold=True)
    if changed or day > last:
        _release(store, table, day, changed)
    return changed


def _release(store: TableStore, table: str, day: dt.date, written: bool = True) -> None:
    notes = store.last_release(HISTORY_SCHEMA)["notes"] | {table: day.isoformat()}
    store.release(HISTORY_SCHEMA, {table: store.last_written(HISTORY_SCHEMA, table)} if written else {}, notes)


def read_history(store: TableStore, table: str) -> DataFrame:
    """Every state of the table's rows, with ``valid_from`` and ``valid_to``."""
    return store.read_table(HISTORY_SCHEMA, table)


def read_day(store: TableStore, table: str, day: dt.date) -> DataFrame:
    """The table as it was on a day; rows that had ended by then are skipped by partition."""
    history = store.read_table(HISTORY_SCHEMA, table, with_hidden=True)
    open_then = F.col(ENDED).isNull() | (F.col(ENDED) > F.lit(day))
    return history.where(open_then & (F.col("valid_from") <= F.lit(day))).drop("valid_from", "valid_to", ENDED)
