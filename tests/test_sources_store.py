"""CSV dialect, type inference, ZIP landing and the versioned table store."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from pitwall.functions import strict_sql
from pitwall.plans.publishing import merge_by_key
from pitwall.sources.store import TableStore, schema_name

# Made-up rows covering the dialect's corner cases: a doubled quote, a quoted
# line break, a trailing space, decomposed Unicode, quoted and bare \N, and an
# empty text field.
DIALECT = (
    'ID,Name,extra,Score,Day\n'
    '1,"A ""quoted"" name",x,1.5,2020-01-02\n'
    '2,"line\nbreak ",y,\\N,"\\N"\n'
    '3,,z,-7,2021-12-31\n'
    '4,"Cafe\u0301",w,2,\\N\n'
)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def archive(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return path


def test_slice_reload_leaves_other_partitions_as_they_are(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="part")
    rows = [(1, "it's", 1), (2, "a=b/c %41\\", 1), (3, None, 1), (4, "d", 2)]
    store.write_table(spark.createDataFrame(rows, "id bigint, k string, n int"), "raw", "t", partition_by=["k", "n"])
    before = store.partitions("raw", "t")
    earlier = store.read_table("raw", "t")
    store.reload_table(spark.createDataFrame([(5, None, 7), (6, None, 8)], "id bigint, k string, n int"), "raw", "t", "k", [None, "d"])
    after = store.partitions("raw", "t")
    kept = {name: version for name, version in before.items() if version == after.get(name)}
    assert len(kept) == 2 and len(after) == 4
    expected = [(1, "it's", 1), (2, "a=b/c %41\\", 1), (5, None, 7), (6, None, 8)]
    assert sorted(map(tuple, store.read_table("raw", "t").collect())) == expected
    assert sorted(map(tuple, spark.table("part_raw.t").collect())) == expected
    assert earlier.count() == 4 and store.row_count("raw", "t") == 4
    assert store.remove_replaced() == 2 and store.read_table("raw", "t").count() == 4


def test_release_makes_tables_current_together(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="rel")
    for table in ("a", "b"):
        store.write_table(spark.range(1), "core", table, hold=True)
        assert not store.exists("core", table)
    store.release("core", {"a": 1, "b": 1})
    store.write_table(spark.range(2), "core", "a", hold=True)
    assert store.read_table("core", "a").count() == 1 and store.read_table("core", "a", version=2).count() == 2
    store.write_table(spark.range(3), "core", "b")
    assert store.last_release("core")["tables"] == {"a": 1, "b": 2} and spark.table("rel_core.b").count() == 3


def test_text_partition_keys_and_partitioning_survive(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="keys")
    store.write_table(spark.createDataFrame([(1, "007"), (2, "7")], "id bigint, k string"), "raw", "t", partition_by=["k"])
    assert sorted(map(tuple, store.read_table("raw", "t").collect())) == [(1, "007"), (2, "7")]
    assert sorted(map(tuple, spark.table("keys_raw.t").collect())) == [(1, "007"), (2, "7")]
    merged = merge_by_key(store, "raw", "t", spark.createDataFrame([(2, "08")], "id bigint, k string"), "id")
    assert sorted(map(tuple, merged.collect())) == [(1, "007"), (2, "08")]
    assert store.partitioning("raw", "t") == ["k"]


def test_replaced_versions_can_be_removed(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"), namespace="old")
    for n in (3, 5):
        store.write_table(spark.range(n), "raw", "t")
    with pytest.raises(Exception):
        store.write_table(spark.range(2).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id")), "raw", "t")
    earlier = TableStore(spark, os.path.join(scratch, "wh"), namespace="old")
    assert earlier.remove_replaced() == 0
    assert store.remove_replaced() == 2 and store.remove_replaced() == 0
    assert store.read_table("raw", "t").count() == 5 and spark.table("old_raw.t").count() == 5
    assert spark.read.option("recursiveFileLookup", True).parquet(store.table_dir("raw", "t")).count() == 5


def test_failed_write_keeps_previous_version(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.write_table(spark.range(5), "core", "t")
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.write_table(broken, "core", "t")
    assert store.read_table("core", "t").count() == 5
    assert store.current_version("core", "t") == 1
    store.write_table(spark.range(7), "core", "t")
    assert store.read_table("core", "t").count() == 7


def test_views_survive_a_new_catalog(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.write_table(spark.range(4), "raw", "nums")
    store.create_view("stage", "evens", "SELECT id FROM raw.nums WHERE id % 2 = 0")
    spark.sql("DROP VIEW stage.evens")
    spark.sql("DROP VIEW raw.nums")
    registered = TableStore(spark, os.path.join(scratch, "wh")).attach()
    assert {"raw.nums", "stage.evens"} <= set(registered)
    assert spark.table("stage.evens").count() == 2
    store.write_table(spark.range(10), "raw", "nums")
    assert spark.table("stage.evens").count() == 5


def test_load_metadata_recorded(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "wh"))
    store.write_table(spark.createDataFrame([(1, "a")], "k bigint, v string"), "raw", "kv")
    rows = store.load_metadata().collect()
    assert [(r.column_name, r.position, r.data_type, r.row_count) for r in sorted(rows, key=lambda r: r.position)] == [
        ("k", 1, "bigint", 1), ("v", 2, "string", 1)]


def test_schema_name_rule():
    assert schema_name(None) == "public" and schema_name("  core ") == "core" and schema_name("   ") == "public"


def test_a_value_is_converted_once():
    assert strict_sql("x", "string", "bigint", "t.x").count("try_cast") == 1
