"""Warehouse jobs on the golden snapshot: build, check, skip, keep previous tables, ingest from ZIP."""

import hashlib
import os
import zipfile

import pytest

from pitwall.plans import warehouse
from pitwall.plans.star import CORE_TABLES
from pitwall.sources.store import TableStore
from tests.golden import GOLDEN_MEMBERS, write_golden


def statuses(runs):
    return {r.model: r.status for r in runs}


def test_what_can_be_released():
    everything = set(CORE_TABLES)
    assert warehouse.releasable(everything, everything) == everything and warehouse.releasable(everything, set()) == everything
    assert warehouse.releasable({"f_pitstop"}, {"f_pitstop"}) == {"f_pitstop"}
    # Without a new lap fact, what it reads waits, and so does everything that reads these or is read with them.
    assert warehouse.releasable(everything - {"f_lap"}, everything) == {"d_season"}
    assert warehouse.releasable(everything - {"f_lap"}, everything - {"f_lap"}) == everything - {"f_lap"}


def _archive(scratch, name, skip=()):
    files = write_golden(os.path.join(scratch, name), skip=skip)
    path = os.path.join(scratch, f"{name}.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for table, local in files.items():
            zf.write(local, GOLDEN_MEMBERS[table])
    return path


def test_refresh_from_archive(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    archive = _archive(scratch, "snap")
    runs = warehouse.refresh_warehouse(store, archive, os.path.join(scratch, "landing"))
    assert set(statuses(runs).values()) == {"pass"}
    assert store.read_table("raw", "circuits").first().name == 'Harbour "Ring", East'


def test_missing_member_fails_full_ingest_but_not_a_subset(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    archive = _archive(scratch, "nostatus", skip=("finish_status",))
    with pytest.raises(FileNotFoundError):
        warehouse.ingest_snapshot(store, archive, os.path.join(scratch, "l1"))
    counts = warehouse.ingest_snapshot(store, archive, os.path.join(scratch, "l2"), tables=["drivers", "races"])
    assert counts == {"drivers": 3, "races": 2}
    assert not store.exists("raw", "finish_status")


def test_ingest_leaves_unselected_tables_untouched(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    archive = _archive(scratch, "snap")
    warehouse.ingest_snapshot(store, archive, os.path.join(scratch, "l1"), tables=["drivers", "seasons"])
    v_seasons = store.current_version("raw", "seasons")
    warehouse.ingest_snapshot(store, archive, os.path.join(scratch, "l2"), tables=["drivers"])
    assert store.current_version("raw", "seasons") == v_seasons
    assert store.current_version("raw", "drivers") == 2


def test_command_line_refresh(spark, scratch, capsys):
    from pitwall.__main__ import main

    archive = _archive(scratch, "cli")
    store = os.path.join(scratch, "store")
    code = main(["refresh", "--store", store, "--archives", archive, "--landing", os.path.join(scratch, "l")])
    out = capsys.readouterr().out.strip().splitlines()
    assert code == 0 and len(out) == 21 and all("\tpass\t" in line for line in out)
    assert main(["attach", "--store", store]) == 0
    assert spark.table("core.f_result").count() == 3
