"""Running sums, ranks and previous rows in small blocks equal plain windows; season tables on hand-written rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.windows import add_rank, previous_value, running_sum
from pitwall.plans import facts, seasons
from tests.compare import as_multiset


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    made = [(rng.choice(["a", "b", None]), rng.randint(1, 40), float(rng.randint(0, 5)), i) for i in range(300)]
    return spark.createDataFrame(made, "g string, at bigint, v double, id bigint")


@pytest.mark.parametrize("block", [1, 3, 100])
def test_blocks_give_what_plain_windows_give(rows, block):
    upto = Window.partitionBy("g").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expected = rows.withColumn("s", F.sum("v").over(upto))
    assert as_multiset(running_sum(rows, ["g"], "at", "v", "s", block).select(expected.columns).collect()) == as_multiset(expected.collect())
    before = rows.withColumn("p", F.lag("id").over(Window.partitionBy("g").orderBy("at", "id")))
    assert as_multiset(previous_value(rows, ["g"], "at", "id", "p", block).select(before.columns).collect()) == as_multiset(before.collect())


def test_rank_shares_places_and_skips(rows):
    expected = rows.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"), F.desc("at"))))
    assert as_multiset(add_rank(rows, ["g"], ["v", "at"], "r").select(expected.columns).collect()) == as_multiset(expected.collect())


# Made-up season: two races; drivers 1 and 2 share a team, driver 3 drives alone.
RACES = [(1, 2020, 1), (2, 2020, 2)]
RESULTS = [(1, 1, 1, 7, 1, 1, 25.0), (2, 1, 2, 7, 2, 2, 18.0), (3, 1, 3, 8, 3, 3, 15.0), (4, 2, 1, 7, None, 3, 0.0), (5, 2, 2, 7, 1, 1, 25.0)]


@pytest.fixture(scope="module")
def season(spark):
    races = spark.createDataFrame(RACES, "raceid bigint, year bigint, round bigint")
    results = spark.createDataFrame(RESULTS, "resultid bigint, raceid bigint, driverid bigint, constructorid bigint, position bigint, positionorder bigint, points double")
    return races, results


def test_teammates_are_compared(season):
    races, results = season
    found = [r.asDict() for r in seasons.teammate_head_to_head(results, races).collect()]
    assert len(found) == 1
    assert {k: found[0][k] for k in ("a_ahead", "b_ahead", "constructorid")} == {"a_ahead": 1, "b_ahead": 1, "constructorid": 7}


def test_standings_that_differ_from_the_points_are_listed(spark, season):
    races, results = season
    standings = spark.createDataFrame(
        [(1, 1, 1, 25.0), (2, 2, 1, 26.0), (3, 2, 2, 43.0), (4, 2, 3, None), (4, 2, 3, None), (5, 9, 1, 1.0)],
        "driverstandingsid bigint, raceid bigint, driverid bigint, points double",
    )
    found = seasons.standings_reconciliation(standings, results, races).collect()
    assert sorted((r.driverstandingsid, r.standing_points, r.computed_points) for r in found) == [(2, 26.0, 25.0), (4, None, 15.0)]


def test_laps_of_a_driver_in_every_race_need_no_broadcast(spark):
    # Half of the made-up laps are driver 1's, and one lap's driver is unknown.
    laps = spark.range(4000).select(
        (F.col("id") % 50).alias("raceid"), F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 20).cast("bigint").alias("driverid"),
        F.col("id").cast("int").alias("lap"), F.lit(1).alias("race_position"), F.lit("1:30.000").alias("lap_time"), F.lit(90000).alias("lap_milliseconds"),
    )
    races = spark.range(50).selectExpr("id AS race_id", "concat('2020-', id) AS race_ref", "DATE'2020-01-01' AS race_date")
    drivers = spark.range(1, 19).selectExpr("id AS driver_id", "concat('d', id) AS driver_ref")
    before = as_multiset(facts.f_lap(laps, races, drivers).collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    old = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = facts.f_lap(laps, races, drivers)
        assert as_multiset(joined.collect()) == before and len(before) > 0
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
