"""Learned race models: finishing order and retirement risk, trained on past seasons with Spark MLlib.

Features are built with joins and grouped aggregates only. Form before a
race comes from the standings after the previous round of the season, and
team, circuit and driver histories from the previous season's aggregates,
so no window ever gathers one driver's whole career (the hot driver is
entered in every race). Models train on seasons before ``test_from`` and
predict the later seasons; the outputs are the held-out predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.windows import previous_value
from pitwall.plans.seasons import results_in_seasons
from pitwall.sources.raw import read_raw

TEST_FROM_SEASON = 2015


def previous_round(races: DataFrame) -> DataFrame:
    """Each race with the race id of the previous round in its season (NULL for the first)."""
    return previous_value(races.select("raceid", "year", "round"), ["year"], "round", "raceid", "prev_raceid")


def _season_history(rs: DataFrame, key: str, value: F.Column, name: str) -> DataFrame:
    """Per ``key`` and season: the mean of ``value`` in the previous season."""
    agg = rs.groupBy(key, "season").agg(F.avg(value).alias(name))
    return agg.select(key, (F.col("season") + 1).alias("season"), name)


def finish_features(results: DataFrame, qualifying: DataFrame, races: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """One row per result of an existing race with grid, qualifying, form and team features."""
    rs = results_in_seasons(results.where(F.col("positionorder").isNotNull()), races)
    prev = previous_round(races).select(F.col("raceid").alias("_raceid"), "prev_raceid")
    q = qualifying.groupBy(F.col("raceid").alias("q_raceid"), F.col("driverid").alias("q_driverid")).agg(
        F.min("position").alias("quali_position")
    )
    form = driver_standings.groupBy(F.col("raceid").alias("s_raceid"), F.col("driverid").alias("s_driverid")).agg(
        F.max("points").alias("points_before"), F.min("position").alias("standing_before")
    )
    team = _season_history(rs, "constructorid", F.col("positionorder"), "team_prev_avg_order")
    f = (
        rs.join(prev, rs.raceid == prev._raceid, "left")
        .join(q, (F.col("raceid") == q.q_raceid) & (F.col("driverid") == q.q_driverid), "left")
        .join(form, (F.col("prev_raceid") == form.s_raceid) & (F.col("driverid") == form.s_driverid), "left")
        .join(team, ["constructorid", "season"], "left")
    )
    return f.select(
        "resultid", "raceid", "driverid", "constructorid", "season",
        F.col("positionorder").cast("double").alias("label"),
        F.col("grid").cast("double").alias("grid"),
        F.coalesce(F.col("quali_position"), F.col("grid")).cast("double").alias("quali_position"),
        F.coalesce("points_before", F.lit(0.0)).alias("points_before"),
        F.coalesce(F.col("standing_before"), F.lit(99)).cast("double").alias("standing_before"),
        F.coalesce("team_prev_avg_order", F.lit(15.0)).alias("team_prev_avg_order"),
    )


FINISH_FEATURES = ["grid", "quali_position", "points_before", "standing_before", "team_prev_avg_order"]


def finish_position_model(results: DataFrame, qualifying: DataFrame, races: DataFrame, driver_standings: DataFrame,
                          test_from: int = TEST_FROM_SEASON, seed: int = 7) -> DataFrame:
    """Gradient-boosted regression of finishing order; predictions for seasons from ``test_from``."""
    data = finish_features(results, qualifying, races, driver_standings)
    train = data.where(F.col("season") < test_from)
    test = data.where(F.col("season") >= test_from)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FINISH_FEATURES, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select(
        "resultid", "raceid", "driverid", "season", F.col("label").alias("actual_order"),
        F.col("prediction").alias("predicted_order"),
    )


def retirement_features(results: DataFrame, races: DataFrame, test_from: int = TEST_FROM_SEASON) -> DataFrame:
    """One row per result of an existing race: retired flag and season, team, circuit, grid and driver history.

    Without history the rate over all seasons before ``test_from`` stands in, so no later outcome leaks in.
    """
    r = races.select(F.col("raceid").alias("_raceid"), "circuitid")
    rs = (
        results_in_seasons(results, races)
        .join(r, F.col("raceid") == F.col("_raceid"), "left")
    )
    retired = (F.col("positiontext") == "R").cast("double")
    rs = rs.withColumn("label", retired)
    team = _season_history(rs, "constructorid", F.col("label"), "team_prev_rate")
    track = _season_history(rs, "circuitid", F.col("label"), "circuit_prev_rate")
    driver = _season_history(rs, "driverid", F.col("label"), "driver_prev_rate")
    f = rs.join(team, ["constructorid", "season"], "left").join(track, ["circuitid", "season"], "left").join(
        driver, ["driverid", "season"], "left"
    )
    base = rs.where(F.col("season") < test_from).agg(F.avg("label")).first()[0] or 0.0
    return f.select(
        "resultid", "raceid", "driverid", "constructorid", "circuitid", "season", "label",
        F.col("season").cast("double").alias("season_f"),
        F.col("grid").cast("double").alias("grid"),
        F.coalesce("team_prev_rate", F.lit(base)).alias("team_prev_rate"),
        F.coalesce("circuit_prev_rate", F.lit(base)).alias("circuit_prev_rate"),
        F.coalesce("driver_prev_rate", F.lit(base)).alias("driver_prev_rate"),
    )


RETIREMENT_FEATURES = ["season_f", "grid", "team_prev_rate", "circuit_prev_rate", "driver_prev_rate"]


def retirement_risk_model(results: DataFrame, races: DataFrame, test_from: int = TEST_FROM_SEASON) -> DataFrame:
    """Logistic model of the probability that an entry retires; held-out probabilities and outcomes."""
    data = retirement_features(results, races, test_from)
    train = data.where(F.col("season") < test_from)
    test = data.where(F.col("season") >= test_from)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=RETIREMENT_FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    out = model.transform(test)
    from pyspark.ml.functions import vector_to_array

    return out.select(
        "resultid", "raceid", "driverid", "season", F.col("label").cast("int").alias("retired"),
        vector_to_array("probability")[1].alias("retire_probability"),
    )


def run_finish_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out finishing-order predictions over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return finish_position_model(raw["results"], raw["qualifying"], raw["races"], raw["driver_standings"])


def run_retirement_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out retirement probabilities over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return retirement_risk_model(raw["results"], raw["races"])
