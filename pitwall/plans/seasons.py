"""Season and career tables recomputed from race results.

Results count only when their race exists (inner join on the race id, which
is unique in races); the season is that race's year. Shared drives (two
entries of one driver in one race) count as separate rows. Aggregations are
keyed by (driver or constructor, season): partial aggregation per task keeps
the hot driver, who is entered in every race, from concentrating rows in
the shuffle. Ranking windows run over the already aggregated per-season
tables, which are as small as the number of drivers in a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.rows import distinct_by_key
from pitwall.operators.windows import add_rank, running_sum
from pitwall.sources.raw import read_raw


def results_in_seasons(results: DataFrame, races: DataFrame, *race_columns: str) -> DataFrame:
    """Results of existing races with the race's ``year`` as ``season`` (and any other race columns)."""
    r = races.select(F.col("raceid").alias("_raceid"), F.col("year").alias("season"), *race_columns)
    return results.join(r, results.raceid == r._raceid, "inner").drop("_raceid")


def _points_sum() -> F.Column:
    return F.coalesce(F.sum("points"), F.lit(0.0)).alias("points")


def _wins() -> F.Column:
    return F.count_if(F.col("position") == 1).alias("wins")


def driver_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver and season: entries, races, points, wins, podiums, classified finishes, best position, laps."""
    rs = results_in_seasons(results, races)
    return rs.groupBy("driverid", "season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("raceid").alias("races"),
        _points_sum(),
        _wins(),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.count("position").alias("classified"),
        F.min("position").alias("best_position"),
        F.sum("laps").alias("laps"),
    )


def season_driver_ranking(results: DataFrame, races: DataFrame) -> DataFrame:
    """Championship table from race results: season points, wins and rank (ties share, next skips)."""
    per_driver = results_in_seasons(results, races).groupBy("season", "driverid").agg(_points_sum(), _wins())
    return add_rank(per_driver, ["season"], ["points", "wins"], "season_rank")


def constructor_season_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per constructor and season: entries, races, distinct drivers, points and wins."""
    rs = results_in_seasons(results, races)
    return rs.groupBy("constructorid", "season").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("raceid").alias("races"),
        F.count_distinct("driverid").alias("drivers"),
        _points_sum(),
        _wins(),
    )


def top_winners_per_season(results: DataFrame, races: DataFrame, top: int = 3) -> DataFrame:
    """Race winners ranked by wins within each season; every driver ranked ``top`` or better (ties kept)."""
    wins = (
        results_in_seasons(results.where(F.col("position") == 1), races)
        .groupBy("season", "driverid")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    ranked = wins.withColumn(
        "win_rank", F.rank().over(Window.partitionBy("season").orderBy(F.desc("wins"))).cast("int")
    )
    return ranked.where(F.col("win_rank") <= top)


def grid_to_finish_gain(results: DataFrame) -> DataFrame:
    """Places gained from the starting grid to the classified finish (pit-lane starts left out)."""
    return results.where((F.col("grid") > 0) & F.col("position").isNotNull()).select(
        "resultid", "raceid", "driverid", "grid", "position",
        (F.col("grid") - F.col("position")).alias("gain"),
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """For teammates in one constructor and season: races together and who finished ahead.

    Each (race, constructor, driver) keeps its best finishing order. Pairs are
    formed only inside one race's team entry (an equi-join on race and
    constructor), whose size is the handful of cars a team enters, and are
    then summed per season.
    """
    # One shuffle on (race, constructor) serves the per-entry aggregation and
    # both sides of the pairing join; repeated entries merge inside each task
    # first, as partial sets.
    entries = (
        distinct_by_key(
            results_in_seasons(results, races).select("raceid", "constructorid", "driverid", "season", "positionorder"),
            ["raceid", "constructorid", "driverid", "season", "positionorder"],
            ("raceid", "constructorid"),
        )
        .groupBy("raceid", "constructorid", "driverid", "season")
        .agg(F.min("positionorder").alias("po"))
    )
    a = entries.select(
        F.col("raceid").alias("a_raceid"), F.col("constructorid").alias("a_constructorid"),
        F.col("driverid").alias("driver_a"), F.col("po").alias("po_a"), "season",
    )
    b = entries.select(
        F.col("raceid").alias("b_raceid"), F.col("constructorid").alias("b_constructorid"),
        F.col("driverid").alias("driver_b"), F.col("po").alias("po_b"),
    )
    pairs = a.join(
        b,
        (a.a_raceid == b.b_raceid) & (a.a_constructorid == b.b_constructorid) & (a.driver_a < b.driver_b),
        "inner",
    )
    return pairs.groupBy("season", F.col("a_constructorid").alias("constructorid"), "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("po_a") < F.col("po_b")).alias("a_ahead"),
        F.count_if(F.col("po_b") < F.col("po_a")).alias("b_ahead"),
    )


def standings_reconciliation(driver_standings: DataFrame, results: DataFrame, races: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Driver standings whose season points differ from the sum of race points up to that round.

    Race points are summed per (driver, season, round) and merged with the
    standings into one stream per (driver, season) ordered by round; a
    running sum gives each standing the points of every round up to its own
    (an as-of lookup without a range join). It runs in blocks of rounds, as
    the driver entered in every race has ever more of them.
    """
    r = races.select(F.col("raceid").alias("_raceid"), F.col("year").alias("season"), "round")
    points = (
        results.join(r, results.raceid == r._raceid, "inner")
        .groupBy("driverid", "season", "round")
        .agg(F.sum("points").alias("_pts"))
        .select(
            "driverid", "season", "round", F.coalesce("_pts", F.lit(0.0)).alias("_pts"),
            F.lit(0).alias("kind"),
            F.lit(None).cast("bigint").alias("driverstandingsid"),
            F.lit(None).cast("bigint").alias("raceid"),
            F.lit(None).cast("double").alias("standing_points"),
        )
    )
    ds = driver_standings.dropDuplicates(["driverstandingsid"])
    standings = ds.join(r, ds.raceid == r._raceid, "inner").select(
        "driverid", "season", "round", F.lit(0.0).alias("_pts"), F.lit(1).alias("kind"),
        "driverstandingsid", "raceid", F.col("points").alias("standing_points"),
    )
    merged = running_sum(points.unionByName(standings), ["driverid", "season"], "round", "_pts", "computed_points")
    computed = merged.where(F.col("kind") == 1)
    diff = F.abs(F.col("standing_points") - F.col("computed_points"))
    return computed.where(F.col("standing_points").isNull() | (diff > tolerance)).select(
        "driverstandingsid", "raceid", "driverid", "standing_points", "computed_points"
    )


def driver_age_at_debut(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's age in whole years at their first race (29 February ages on 28 February)."""
    r = races.select(F.col("raceid").alias("_raceid"), F.col("date").alias("race_date"))
    first = (
        results.join(r, results.raceid == r._raceid, "inner")
        .groupBy(F.col("driverid").alias("_driverid"))
        .agg(F.min("race_date").alias("first_race_date"))
    )
    d = drivers.select("driverid", "dob").join(first, F.col("driverid") == first._driverid, "inner")
    years = F.year("first_race_date") - F.year("dob")
    not_reached = F.add_months(F.col("dob"), (years * 12).cast("int")) > F.col("first_race_date")
    age = F.when(F.col("dob").isNotNull(), years - F.when(not_reached, 1).otherwise(0))
    return d.select("driverid", "first_race_date", age.cast("int").alias("age_years"))


def race_calendar_rollup(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races by circuit country and season, with per-country and overall subtotals."""
    c = circuits.select(F.col("circuitid").alias("_circuitid"), "country")
    r = races.join(c, races.circuitid == c._circuitid, "left")
    rolled = r.rollup("country", "year").agg(
        F.count(F.lit(1)).alias("races"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "country_year").when(F.col("_gid") == 1, "country").otherwise("all")
    )
    return rolled.select(level.alias("grouping_level"), "country", "year", "races")


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct drivers with a result in each season.

    A HyperLogLog sketch per season (2^14 buckets, about 0.8% standard
    error) merges across tasks; while a season holds few drivers the sketch
    keeps exact coupon lists, so small counts come out exact.
    """
    rs = results_in_seasons(results.where(F.col("driverid").isNotNull()), races)
    return rs.groupBy("season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driverid", lg_config_k)).alias("approx_drivers")
    )


def run_driver_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Driver season summary over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return driver_season_summary(raw["results"], raw["races"])


def run_season_driver_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed championship table over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return season_driver_ranking(raw["results"], raw["races"])


def run_constructor_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Constructor season summary over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return constructor_season_summary(raw["results"], raw["races"])


def run_top_winners_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Top race winners per season over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return top_winners_per_season(raw["results"], raw["races"])


def run_grid_to_finish_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-to-finish gain per result over a folder of raw tables."""
    return grid_to_finish_gain(read_raw(spark, folder)["results"])


def run_teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Teammate head-to-head over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return teammate_head_to_head(raw["results"], raw["races"])


def run_standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Standings that disagree with summed race points, over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return standings_reconciliation(raw["driver_standings"], raw["results"], raw["races"])


def run_driver_age_at_debut(spark: SparkSession, folder: str) -> DataFrame:
    """Driver age at debut over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return driver_age_at_debut(raw["drivers"], raw["results"], raw["races"])


def run_race_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Race counts by country and season with subtotals, over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return race_calendar_rollup(raw["races"], raw["circuits"])


def run_approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct drivers per season over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return approx_distinct_drivers_per_season(raw["results"], raw["races"])


def driver_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver, season and round raced: points scored in that round and the season total so far.

    The running total is summed in blocks of rounds, so a driver entered in
    every race of a long season never forms one large group.
    """
    r = races.select(F.col("raceid").alias("_raceid"), F.col("year").alias("season"), "round")
    per_round = (
        results.join(r, results.raceid == r._raceid, "inner")
        .groupBy("driverid", "season", "round")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("round_points"))
    )
    return running_sum(per_round, ["driverid", "season"], "round", "round_points", "season_points")


def constructor_reliability(results: DataFrame, races: DataFrame, finish_status: DataFrame) -> DataFrame:
    """Per constructor and season: entries, retirements, retirement share and the most frequent retirement status.

    An entry retired when its position text is ``R``. The most frequent
    status among retirements is found from (constructor, season, status)
    counts, ties going to the smallest status id.
    """
    rs = results_in_seasons(results, races)
    retired = F.col("positiontext") == "R"
    totals = rs.groupBy("constructorid", "season").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(retired).alias("retirements")
    )
    status = finish_status.select(F.col("statusid").alias("_statusid"), "status")
    by_status = (
        rs.where(retired)
        .groupBy("constructorid", "season", "statusid")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("constructorid").alias("_c"), F.col("season").alias("_s"))
        .agg(F.max(F.struct(F.col("_n"), F.negative("statusid").alias("_neg"))).alias("_top"))
        .select("_c", "_s", (-F.col("_top._neg")).alias("top_statusid"))
    )
    out = totals.join(by_status, (totals.constructorid == by_status._c) & (totals.season == by_status._s), "left")
    out = out.join(status, out.top_statusid == status._statusid, "left")
    return out.select(
        "constructorid", "season", "entries", "retirements",
        (F.col("retirements") / F.col("entries")).alias("retirement_share"),
        F.col("status").alias("top_retirement_status"),
    )


def run_driver_points_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Points progression per driver and round over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return driver_points_progression(raw["results"], raw["races"])


def run_constructor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Constructor reliability per season over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return constructor_reliability(raw["results"], raw["races"], raw["finish_status"])
