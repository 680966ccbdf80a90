"""Invariants: results do not depend on partition counts; facts keep their sources' rows; casts are validated."""

import pytest

from pitwall.functions import conversion_sql
from pitwall.plans import laps, quality, seasons, staging, star
from pitwall.sources.raw import read_raw
from tests.compare import as_multiset


@pytest.mark.parametrize("run", [
    star.run_d_driver, star.run_f_result, laps.run_lap_gap_to_leader, laps.run_pit_stints,
    seasons.run_teammate_head_to_head, seasons.run_standings_reconciliation,
])
def test_partition_count_does_not_change_results(spark, odd_folder, run):
    before = as_multiset(run(spark, odd_folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = as_multiset(run(spark, odd_folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert before == after


def test_lap_fact_keeps_every_lap_row(spark, odd_folder):
    raw = read_raw(spark, odd_folder)
    assert star.run_f_lap(spark, odd_folder).count() == raw["lap_times"].count()
    assert star.run_f_pitstop(spark, odd_folder).count() == raw["pit_stops"].count()


def test_staging_validation_counts_bad_values(spark):
    # Made-up raw rows with text where numbers and clock times are expected.
    races = spark.createDataFrame(
        [(1, "2020", "1", 5, "Prix", "2020-01-01", "25:00:00", "u", None, None, None, None, None, None, None, None, None, None),
         (2, "abc", "2", 5, "Prix", "2020-02-01", "14:05:00", "u", None, "9:00", None, None, None, None, None, None, None, None),
         (3, None, "99999999999", 5, "Prix", "2020-03-01", None, "u", None, None, None, None, None, None, None, None, None, None)],
        "raceid bigint, year string, round string, circuitid bigint, name string, date string, time string, url string, "
        "fp1_date string, fp1_time string, fp2_date string, fp2_time string, fp3_date string, fp3_time string, "
        "quali_date string, quali_time string, sprint_date string, sprint_time string",
    )
    report = quality.validate_staging_casts({"races": races}, ["stg_races"])
    bad = {r.column_name: r.bad_values for r in report.collect()}
    assert bad["year"] == 1 and bad["round"] == 1 and bad["time"] == 1 and bad["fp1_time"] == 1
    with pytest.raises(Exception, match="cannot convert races"):
        staging.stg_races(races).collect()


@pytest.mark.parametrize("source, value, target, expected", [
    ("string", "14:05:00", "time", True), ("string", "", "time", False), ("string", "9:00", "time", False), ("string", "7", "time", False),
    ("string", "24:00:00", "time", False), ("string", "14:05:00+05:00", "time", False), ("string", "1d", "double", False), ("string", "5\n", "bigint", False),
    ("string", "1.5e3", "double", True), ("double", 3.7, "int", False), ("double", 3.0, "int", True), ("bigint", 1 << 40, "int", False),
])
def test_only_exact_values_convert(spark, source, value, target, expected):
    df = spark.createDataFrame([(value,)], f"v {source}")
    assert df.selectExpr(f"{conversion_sql('v', source, target)} IS NOT NULL AS ok").first().ok == expected


def test_driver_with_lap_one_only_has_a_trend_row(spark):
    # Made-up laps: driver 1 stops after lap 1, driver 2 slows by 10 ms a lap.
    rows = [(1, 1, 1, 90000), *[(1, 2, lap, 80000 + 10 * lap) for lap in (1, 2, 3, 4)]]
    found = laps.lap_time_trend(spark.createDataFrame(rows, "raceid bigint, driverid bigint, lap bigint, milliseconds bigint"))
    got = {r.driverid: (r.laps, r.slope_ms_per_lap) for r in found.collect()}
    assert got[1] == (0, None) and got[2] == (3, pytest.approx(10.0))


def test_lap_trend_needs_two_laps_with_a_time(spark):
    rows = spark.createDataFrame([(1, 1, 2, 90_000), (1, 1, 3, None), (1, 2, 2, 90_000), (1, 2, 4, 91_000)], "raceid bigint, driverid bigint, lap bigint, milliseconds bigint")
    assert {r.driverid: (r.laps, r.slope_ms_per_lap) for r in laps.lap_time_trend(rows).collect()} == {1: (2, None), 2: (2, 500.0)}
