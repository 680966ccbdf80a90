"""Live timing over streams of lap and pit-stop rows.

Rows may arrive late (after rows of later races) and repeated. No watermark
is set, so no row is ever dropped for lateness; state is kept in the
checkpoint and survives restarts. Repeats are absorbed inside the state:
each key keeps the set of its distinct rows, which is bounded by the laps
of one driver's race (or the stops of one ten-lap window), so a single
streaming aggregation both deduplicates and summarises. Where whole rows are
stored, repeats are looked up in the stored table and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.raw import RAW_SCHEMAS
from pitwall.streaming.sinks import FirstRowLog, UpdateLog

LAP_KEY = ["raceid", "driverid", "lap"]
RACE_STATE_KEY = ["raceid", "driverid"]
PIT_WINDOW_KEY = ["raceid", "window_start_lap"]
WINDOW_LAPS = 10


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows from Parquet files arriving in ``source``; a micro-batch takes all new files by default."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def race_state(laps: DataFrame) -> DataFrame:
    """Per (race, driver): laps completed, total time, best lap and position at the latest lap."""
    rows = F.collect_set(F.struct("lap", "milliseconds", "position")).alias("_laps")
    agg = laps.groupBy(*RACE_STATE_KEY).agg(rows)
    return agg.select(
        *RACE_STATE_KEY,
        F.array_max(F.transform("_laps", lambda x: x["lap"])).alias("laps_completed"),
        F.aggregate("_laps", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["milliseconds"], F.lit(0).cast("bigint"))).alias("total_ms"),
        F.array_min(F.transform("_laps", lambda x: x["milliseconds"])).alias("best_lap_ms"),
        F.array_max("_laps")["position"].alias("last_position"),
    )


def pit_windows(stops: DataFrame, window_laps: int = WINDOW_LAPS) -> DataFrame:
    """Per (race, window of ``window_laps`` laps): distinct stops and distinct drivers who stopped."""
    start = (F.floor((F.col("lap") - 1) / window_laps) * window_laps + 1).cast("bigint")
    rows = F.collect_set(F.struct(*stops.columns)).alias("_rows")
    agg = stops.withColumn("window_start_lap", start).groupBy(*PIT_WINDOW_KEY).agg(rows, F.collect_set("driverid").alias("_drivers"))
    return agg.select(
        *PIT_WINDOW_KEY,
        F.size("_rows").cast("bigint").alias("stops"),
        F.size("_drivers").cast("bigint").alias("drivers"),
    )


def run_update_stream(result: DataFrame, sink: UpdateLog, checkpoint: str) -> None:
    """Run an update-mode stream over everything available now, then stop."""
    query = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def race_state_job(spark: SparkSession, source: str, sink_path: str, checkpoint: str, files_per_batch: int | None = None) -> UpdateLog:
    """Process all lap files available in ``source`` into the race-state sink; resumable."""
    sink = UpdateLog(spark, sink_path, RACE_STATE_KEY)
    run_update_stream(race_state(read_stream(spark, source, "lap_times", files_per_batch)), sink, checkpoint)
    return sink


def pit_windows_job(spark: SparkSession, source: str, sink_path: str, checkpoint: str, files_per_batch: int | None = None) -> UpdateLog:
    """Process all pit-stop files available in ``source`` into the lap-window sink; resumable."""
    sink = UpdateLog(spark, sink_path, PIT_WINDOW_KEY)
    run_update_stream(pit_windows(read_stream(spark, source, "pit_stops", files_per_batch)), sink, checkpoint)
    return sink


def dedup_laps_job(spark: SparkSession, source: str, sink_path: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct lap row once to a stored table; resumable and exactly once.

    Laps stored by earlier batches are looked up in the table, so copies in
    later batches or after a restart are dropped, however many laps there are.
    """
    sink = FirstRowLog(spark, sink_path, LAP_KEY)
    query = (
        read_stream(spark, source, "lap_times", files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.rows()
