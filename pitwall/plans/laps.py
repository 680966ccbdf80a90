"""Lap and pit-stop analyses over the raw lap_times and pit_stops tables.

Lap rows repeated exactly count once: a lap row is identified by (raceid,
driverid, lap), and rows equal on that key are copies. Rows of unknown races
or drivers take part as they are. Each query shuffles the laps once, on the
widest key its windows share (race, or race and driver); copies are merged
after that shuffle, and every window reuses it. A race or a driver's race
is a bounded group; the hot driver entered in every race is spread over all
races and never forms one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_time_to_ms
from pitwall.operators.rows import distinct_by_key
from pitwall.sources.raw import read_raw

LAP_KEY = ("raceid", "driverid", "lap")


def distinct_laps(lap_times: DataFrame, cluster=("raceid", "driverid")) -> DataFrame:
    """Lap rows with exact repeats removed, hash-partitioned on ``cluster`` (see ``distinct_by_key``)."""
    return distinct_by_key(lap_times, LAP_KEY, cluster)


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every (race, driver, lap) whose time equals the race's fastest lap.

    Laps are ranked by time within their race. As only the first rank is
    kept, Spark drops slower laps in each task before the shuffle.
    """
    laps = lap_times.select("raceid", "driverid", "lap", "milliseconds").where(F.col("milliseconds").isNotNull())
    place = F.rank().over(Window.partitionBy("raceid").orderBy("milliseconds"))
    return laps.withColumn("_place", place).where(F.col("_place") == 1).drop("_place").dropDuplicates(list(LAP_KEY))


def circuit_lap_record(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit id: best lap time and the first lap row that set it.

    Ties on time go to the earliest race date, then smallest race id,
    driver id and lap. A record is the fastest lap of its race, so only
    those are compared.
    """
    r = races.select(F.col("raceid").alias("_raceid"), "circuitid", F.col("date").alias("race_date"))
    laps = fastest_lap_per_race(lap_times)
    j = laps.join(r, laps.raceid == r._raceid, "inner")
    best = j.groupBy("circuitid").agg(
        F.min(F.struct("milliseconds", "race_date", "raceid", "driverid", "lap")).alias("b")
    )
    return best.select(
        "circuitid",
        F.col("b.milliseconds").alias("best_ms"),
        F.col("b.raceid").alias("raceid"),
        F.col("b.driverid").alias("driverid"),
        F.col("b.lap").alias("lap"),
        F.col("b.race_date").alias("race_date"),
    )


def lap_delta_previous(lap_times: DataFrame) -> DataFrame:
    """Each lap's time, the same driver's time at lap - 1 (if present) and the change."""
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"))
    prev_lap = Window.partitionBy("raceid", "driverid").orderBy("lap").rangeBetween(-1, -1)
    prev = F.max("milliseconds").over(prev_lap)
    return laps.select(
        "raceid", "driverid", "lap", "milliseconds",
        prev.alias("prev_ms"),
    ).withColumn("delta_ms", F.col("milliseconds") - F.col("prev_ms"))


def lap_gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Running race time of each driver at each lap and the gap to the lap's leader.

    Both windows (per driver's race, and per race and lap) are sub-keys of
    the race, so one hash partitioning on ``raceid`` serves both.
    """
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"), cluster=("raceid",))
    running = Window.partitionBy("raceid", "driverid").orderBy("lap").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = laps.withColumn("cumulative_ms", F.sum("milliseconds").over(running))
    leader = F.min("cumulative_ms").over(Window.partitionBy("raceid", "lap"))
    return cum.select(
        "raceid", "driverid", "lap", "cumulative_ms",
        (F.col("cumulative_ms") - leader).alias("gap_ms"),
    )


def lap_time_trend(lap_times: DataFrame) -> DataFrame:
    """Least-squares slope of lap time on lap number per driver and race, lap 1 left out.

    The slope is covariance over variance of the lap number, both computed
    by Spark's numerically stable aggregates; it is NULL with fewer than two
    distinct laps that have a time. A driver with lap 1 only has a row as well, with no laps.
    """
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"))
    counted = F.when(F.col("lap") != 1, F.col("lap"))
    x = counted.cast("double")
    y = F.col("milliseconds").cast("double")
    timed = F.when(y.isNotNull(), counted)
    return laps.groupBy("raceid", "driverid").agg(
        F.count(counted).alias("laps"),
        F.min(timed).alias("_first"),
        F.max(timed).alias("_last"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(timed.cast("double")).alias("_var"),
    ).select(
        "raceid", "driverid", "laps",
        F.when(F.col("_first") < F.col("_last"), F.col("_cov") / F.col("_var")).alias("slope_ms_per_lap"),
    )


def pit_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops per driver and race, with lap count and mean lap time.

    Laps and stops of one driver's race are merged into one ordered event
    stream (laps before a stop on the same lap, since the stop ends that
    lap's stint). A running count of stops numbers the stints, so no range
    join between laps and stints is needed. Stops on or after the driver's
    last lap start no stint.
    """
    cluster = ("raceid", "driverid")
    laps = lap_times.select("raceid", "driverid", "lap", "milliseconds", F.lit(0).alias("kind"))
    stops = pit_stops.where(F.col("lap").isNotNull()).select(
        "raceid", "driverid", "lap", F.lit(None).cast("bigint").alias("milliseconds"), F.lit(1).alias("kind")
    )
    # One shuffle and one sort, after which repeated lap rows and repeated stop laps are merged.
    events = distinct_by_key(laps.unionByName(stops), ["raceid", "driverid", "lap", "kind"], cluster)
    per_race = Window.partitionBy(*cluster)
    ordered = per_race.orderBy("lap", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stint = F.sum("kind").over(ordered) + 1 - F.col("kind")
    stints = events.withColumn("stint", stint.cast("int")).groupBy("raceid", "driverid", "stint").agg(
        F.count_if(F.col("kind") == 0).alias("laps"),
        F.avg("milliseconds").alias("avg_ms"),
        F.max(F.when(F.col("kind") == 0, F.col("lap"))).alias("_lap"),
        F.max(F.when(F.col("kind") == 1, F.col("lap"))).alias("_stop_lap"),
    )
    # Both look-ups go over the stints, which are far fewer than the laps.
    first_lap = F.coalesce(F.lag("_stop_lap").over(per_race.orderBy("stint")) + 1, F.lit(1).cast("bigint"))
    stints = stints.withColumn("first_lap", first_lap).withColumn("_last", F.max("_lap").over(per_race))
    stints = stints.where(F.col("_last").isNotNull() & ((F.col("stint") == 1) | (F.col("first_lap") <= F.col("_last"))))
    return stints.select(
        "raceid", "driverid", "stint", "first_lap",
        F.least("_stop_lap", "_last").alias("last_lap"),
        F.col("laps").cast("bigint").alias("laps"),
        "avg_ms",
    )


def pitstop_summary_per_race(pit_stops: DataFrame) -> DataFrame:
    """Per race: distinct stops, drivers who stopped, shortest, longest and mean stop."""
    stops = distinct_by_key(pit_stops, pit_stops.columns, ("raceid",))
    return stops.groupBy("raceid").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driverid").alias("drivers"),
        F.min("milliseconds").alias("min_ms"),
        F.max("milliseconds").alias("max_ms"),
        F.avg(F.col("milliseconds") / F.lit(1000.0)).alias("avg_seconds"),
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifier's best session time and gap to the race's fastest qualifier."""
    q = distinct_by_key(qualifying, qualifying.columns, ("raceid",))
    best = F.least(lap_time_to_ms("q1"), lap_time_to_ms("q2"), lap_time_to_ms("q3"))
    q = q.select("qualifyid", "raceid", "driverid", best.alias("best_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("raceid"))
    return q.select(
        "qualifyid", "raceid", "driverid", "best_ms",
        pole.alias("pole_ms"),
        (F.col("best_ms") - pole).alias("gap_ms"),
    )


def qualifying_progression(qualifying: DataFrame) -> DataFrame:
    """Who advanced from the first and second qualifying session of each race, and the gap to the cut-off.

    One row per qualifier and session with a time in it or in a later one.
    The cut-off is the slowest time of those who advanced.
    """
    q = distinct_by_key(qualifying, qualifying.columns, ("raceid",))
    q = q.select("qualifyid", "raceid", "driverid", *[lap_time_to_ms(c).alias(c) for c in ("q1", "q2", "q3")])
    sessions = F.explode(F.array(
        F.struct(F.lit(1).alias("session"), F.col("q1").alias("session_ms"), F.coalesce("q2", "q3").isNotNull().alias("advanced")),
        F.struct(F.lit(2).alias("session"), F.col("q2").alias("session_ms"), F.col("q3").isNotNull().alias("advanced")),
    ))
    rows = q.select("qualifyid", "raceid", "driverid", sessions.alias("s")).select("qualifyid", "s.session", "raceid", "driverid", "s.session_ms", "s.advanced")
    cutoff = F.max(F.when(F.col("advanced"), F.col("session_ms"))).over(Window.partitionBy("raceid", "session"))
    rows = rows.where(F.col("advanced") | F.col("session_ms").isNotNull()).withColumn("cutoff_ms", cutoff)
    return rows.withColumn("gap_ms", F.col("session_ms") - F.col("cutoff_ms"))


def driver_race_summary(raw) -> DataFrame:
    """One row per driver and race weekend: result, sprint, qualifying, laps and pit stops side by side.

    Each table is summed up per (race, driver) before it is joined, so the
    rows of one never multiply those of another.
    """
    key = ["raceid", "driverid"]

    def once(table: str, *columns: str) -> DataFrame:
        return distinct_by_key(raw[table], raw[table].columns, ("raceid",)).select(*key, *columns)

    races = raw["races"].select("raceid", F.col("year").alias("season"))
    entries = raw["results"].groupBy(*key).agg(
        F.count(F.lit(1)).alias("entries"), F.min("position").alias("best_position"), F.sum("points").alias("points")
    )
    parts = (
        raw["sprint_results"].groupBy(*key).agg(F.sum("points").alias("sprint_points")),
        once("qualifying", "position").groupBy(*key).agg(F.min("position").alias("qualifying_position")),
        once("lap_times", "milliseconds").groupBy(*key).agg(
            F.count(F.lit(1)).alias("laps_timed"), F.sum("milliseconds").alias("race_ms"), F.min("milliseconds").alias("best_lap_ms")
        ),
        once("pit_stops", "milliseconds").groupBy(*key).agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").alias("pit_ms")),
    )
    found = entries.join(races, "raceid")
    for part in parts:
        found = found.join(part, key, "left")
    return found.select(
        *key, "season", "entries", "best_position", "points", F.coalesce("sprint_points", F.lit(0.0)).alias("sprint_points"), "qualifying_position",
        F.coalesce("laps_timed", F.lit(0)).alias("laps_timed"), "race_ms", "best_lap_ms", F.coalesce("stops", F.lit(0)).alias("stops"), "pit_ms",
    )


def approx_lap_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per circuit id: distinct lap rows and approximate median and 90th percentile lap time.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most 1/accuracy of the group size, so each circuit's
    group is summarised per task before the shuffle however large it grows.
    """
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"), cluster=None)
    r = races.select(F.col("raceid").alias("_raceid"), "circuitid")
    j = laps.join(r, laps.raceid == r._raceid, "inner")
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return j.groupBy("circuitid").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q")).select(
        "circuitid", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms")
    )


def run_fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest lap of each race over a folder of raw tables."""
    return fastest_lap_per_race(read_raw(spark, folder)["lap_times"])


def run_circuit_lap_record(spark: SparkSession, folder: str) -> DataFrame:
    """Lap record per circuit over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return circuit_lap_record(raw["lap_times"], raw["races"])


def run_lap_delta_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Lap-to-lap change of lap time over a folder of raw tables."""
    return lap_delta_previous(read_raw(spark, folder)["lap_times"])


def run_lap_gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Running race time and gap to the leader over a folder of raw tables."""
    return lap_gap_to_leader(read_raw(spark, folder)["lap_times"])


def run_lap_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Pace-fade slope per driver and race over a folder of raw tables."""
    return lap_time_trend(read_raw(spark, folder)["lap_times"])


def run_pit_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Stints between pit stops over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return pit_stints(raw["lap_times"], raw["pit_stops"])


def run_pitstop_summary_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Pit-stop summary per race over a folder of raw tables."""
    return pitstop_summary_per_race(read_raw(spark, folder)["pit_stops"])


def run_qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying gap to pole over a folder of raw tables."""
    return qualifying_gap_to_pole(read_raw(spark, folder)["qualifying"])


def run_approx_lap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lap-time quantiles per circuit over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return approx_lap_quantiles(raw["lap_times"], raw["races"])


def pit_stop_time_loss(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Time lost to each pit stop: in-lap plus out-lap minus twice the driver's median lap of that race.

    The median is exact per (race, driver), a group bounded by the laps of
    one race; laps and stops meet in one join on (race, driver, lap).
    NULL when the in-lap or the out-lap is missing.
    """
    laps = distinct_laps(lap_times.select(*LAP_KEY, "milliseconds"))
    typical = laps.groupBy("raceid", "driverid").agg(F.median("milliseconds").alias("median_lap_ms"))
    stops = pit_stops.dropDuplicates(["raceid", "driverid", "stop"]).select("raceid", "driverid", "stop", "lap")
    in_lap = laps.select("raceid", "driverid", "lap", F.col("milliseconds").alias("in_lap_ms"))
    out_lap = laps.select("raceid", "driverid", (F.col("lap") - 1).alias("lap"), F.col("milliseconds").alias("out_lap_ms"))
    j = (
        stops.join(in_lap, ["raceid", "driverid", "lap"], "left")
        .join(out_lap, ["raceid", "driverid", "lap"], "left")
        .join(typical, ["raceid", "driverid"], "left")
    )
    return j.select(
        "raceid", "driverid", "stop", "lap", "in_lap_ms", "out_lap_ms", "median_lap_ms",
        (F.col("in_lap_ms") + F.col("out_lap_ms") - 2 * F.col("median_lap_ms")).alias("time_loss_ms"),
    )


def run_pit_stop_time_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Pit-stop time loss over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return pit_stop_time_loss(raw["lap_times"], raw["pit_stops"])


def circuit_overtaking_index(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit id: how much running positions change from one lap to the next.

    For every distinct lap row whose previous lap (lap - 1) of the same
    driver's race exists, the absolute change of running position is taken;
    ``position_changes`` counts those pairs and ``mean_abs_change`` averages
    them over all races held at the circuit. The lap window is per driver's
    race and the per-circuit average is a partial aggregate, so a circuit's
    growing group never gathers in one task.
    """
    laps = distinct_laps(lap_times.select(*LAP_KEY, "position"))
    prev = Window.partitionBy("raceid", "driverid").orderBy("lap").rangeBetween(-1, -1)
    moves = laps.select("raceid", (F.col("position") - F.max("position").over(prev)).alias("_d")).where(F.col("_d").isNotNull())
    r = races.select(F.col("raceid").alias("_raceid"), "circuitid")
    j = moves.join(r, moves.raceid == r._raceid, "inner")
    return j.groupBy("circuitid").agg(
        F.count(F.lit(1)).alias("position_changes"),
        F.avg(F.abs("_d")).alias("mean_abs_change"),
    )


def run_circuit_overtaking_index(spark: SparkSession, folder: str) -> DataFrame:
    """Overtaking index per circuit over a folder of raw tables."""
    raw = read_raw(spark, folder)
    return circuit_overtaking_index(raw["lap_times"], raw["races"])


def run_qualifying_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Progression through the qualifying sessions over a folder of raw tables."""
    return qualifying_progression(read_raw(spark, folder)["qualifying"])


def run_driver_race_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Race weekends of every driver over a folder of raw tables."""
    return driver_race_summary(read_raw(spark, folder))
