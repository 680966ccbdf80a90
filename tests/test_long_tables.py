"""Plans of jobs over long tables: what a task holds in memory and what is shuffled."""

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators import checks
from pitwall.operators.rows import distinct_by_key
from pitwall.plans import facts, laps
from pitwall.plans.incremental import by_season

LAPS = "raceid bigint, driverid bigint, lap bigint, position bigint, time string, milliseconds bigint"


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_laps_are_merged_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, lap, 1, "", 90000 + 10 * lap) for lap in (1, 2, 3, 3)], LAPS)
    trend = laps.lap_time_trend(rows)
    assert plan(trend).rindex("Aggregate") < plan(trend).index("Exchange") and "ObjectHashAggregate" not in plan(trend)
    assert [(r.laps, round(r.slope_ms_per_lap, 6)) for r in trend.collect()] == [(2, 10.0)]


def test_stints_merge_laps_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, lap, 1, "", 90000) for lap in (1, 2, 3, 3)], LAPS)
    stints = laps.pit_stints(rows, spark.sql("SELECT 1L AS raceid, 1L AS driverid, 2L AS lap"))
    assert "ObjectHashAggregate" not in plan(stints)
    assert sorted((r.stint, r.first_lap, r.last_lap, r.laps) for r in stints.collect()) == [(1, 1, 2, 2), (2, 3, 3, 1)]


def test_unique_check_counts_after_the_shuffle(spark):
    found = checks.check_unique(spark.sql("SELECT id % 9 AS k FROM range(10)"), "k")
    assert plan(found).rindex("Aggregate") < plan(found).index("Exchange")
    assert [tuple(r) for r in found.collect()] == [(0, 2)]


@pytest.fixture()
def f_lap(spark):
    races = spark.createDataFrame([(1, "2020-1", None), (9, "2020-9", None)], "race_id bigint, race_ref string, race_date date")
    drivers = spark.createDataFrame([(5, "five"), (6, "six")], "driver_id bigint, driver_ref string")
    staged = spark.sql("SELECT id AS raceid, id + 4 AS driverid, 1 AS lap, 1 AS race_position, '1:30' AS lap_time, 90000 AS lap_milliseconds FROM range(1, 3)")
    return facts.f_lap(staged, races, drivers)


def test_laps_are_not_sorted_to_look_up_races_and_drivers(f_lap):
    assert "SortMergeJoin" not in plan(f_lap) and plan(f_lap).count("ShuffledHashJoin") == 2
    assert {(r.race_ref, r.driver_ref) for r in f_lap.collect()} == {("2020-1", "five"), (None, "six")}


def test_keys_of_facts_are_not_shuffled_by_season(f_lap):
    moved = by_season("f_lap", f_lap)
    text = plan(moved)
    assert "md5" in text and "md5" not in text[text.index("Exchange"):]
    assert moved.columns == [*f_lap.columns, "_season"]
    assert sorted(map(tuple, moved.drop("_season").collect()), key=str) == sorted(map(tuple, f_lap.collect()), key=str)


def test_repeated_rows_are_dropped_in_the_one_sort_that_windows_use(spark):
    rows = [(1, 1, 1, None), (1, 1, 1, None), (1, 1, 2, 5), (1, None, None, None), (1, None, None, None), (None, None, None, None)]
    once = distinct_by_key(spark.createDataFrame(rows, "raceid long, driverid long, lap long, ms long"), ["raceid", "driverid", "lap"], ("raceid", "driverid"))
    text = plan(once.withColumn("n", F.count("*").over(Window.partitionBy("raceid", "driverid").orderBy("lap"))))
    assert "Aggregate" not in text and text.count("Sort [") == 1
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(rows), key=str)
