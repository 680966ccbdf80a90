"""Histories against the snapshots they were made of."""

import datetime as dt
import os

import pytest
from pitwall.plans.history import HISTORY_SCHEMA, extend_history, read_day, read_history
from pitwall.sources.store import TableStore

DAY = [dt.date(2024, 1, d) for d in range(1, 9)]


def people(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string, born date")


def test_loading_a_day_again(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="again")
    first = people(spark, [(1, "a", None), (2, "", None), (3, None, DAY[0]), (3, None, DAY[0])])
    second = people(spark, [(1, "A", None), (2, None, None), (3, None, DAY[0])])
    assert extend_history(store, "people", first, DAY[0]) and not extend_history(store, "people", first, DAY[0])
    assert extend_history(store, "people", second, DAY[1])
    version, rows = store.current_version(HISTORY_SCHEMA, "people"), read_history(store, "people").collect()
    assert not extend_history(store, "people", second, DAY[1])
    assert store.current_version(HISTORY_SCHEMA, "people") == version
    assert len(rows) == 5
    # A corrected snapshot of the last day takes the place of the first one.
    assert extend_history(store, "people", people(spark, [(1, "a", None), (4, "x", None)]), DAY[1])
    found = {(r.id, r.name, r.valid_from, r.valid_to) for r in read_history(store, "people").collect()}
    assert found == {(1, "a", DAY[0], None), (2, "", DAY[0], DAY[1]), (3, None, DAY[0], DAY[1]), (4, "x", DAY[1], None)}
    with pytest.raises(ValueError, match="too late"):
        extend_history(store, "people", first, DAY[0])
    with pytest.raises(ValueError, match="other columns"):
        extend_history(store, "people", first.drop("born"), DAY[2])


def test_only_open_rows_are_written(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="open")
    for n, day in enumerate(DAY[:4]):
        extend_history(store, "people", people(spark, [(1, "stays", None), (2, f"state {n}", None)]), day)
    slices = store.partitions(HISTORY_SCHEMA, "people")
    assert len(slices) == 4 and len(set(slices.values())) == 3
    assert slices[f"_ended={DAY[1]}"] < slices[f"_ended={DAY[2]}"] < slices[f"_ended={DAY[3]}"]


def test_a_stopped_load_changes_nothing(spark, scratch, monkeypatch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="halted")
    first, second = people(spark, [(1, "a", None)]), people(spark, [(2, "b", None)])
    extend_history(store, "people", first, DAY[0])
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "release", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            extend_history(store, "people", second, DAY[1])
    assert read_history(store, "people").count() == 1 and read_day(store, "people", DAY[1]).first().id == 1
    assert extend_history(store, "people", second, DAY[1]) and read_history(store, "people").count() == 2
