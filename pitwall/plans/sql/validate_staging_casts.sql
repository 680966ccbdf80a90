SELECT 'constructor_standings' AS table_name, 'position' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE position IS NOT NULL AND TRY_CAST(position AS INTEGER) IS NULL) AS bad_values FROM constructor_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, 'wins' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE wins IS NOT NULL AND TRY_CAST(wins AS INTEGER) IS NULL) AS bad_values FROM constructor_standings
UNION ALL
SELECT 'driver_standings' AS table_name, 'position' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE position IS NOT NULL AND TRY_CAST(position AS INTEGER) IS NULL) AS bad_values FROM driver_standings
UNION ALL
SELECT 'driver_standings' AS table_name, 'wins' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE wins IS NOT NULL AND TRY_CAST(wins AS INTEGER) IS NULL) AS bad_values FROM driver_standings
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE number IS NOT NULL AND TRY_CAST(number AS INTEGER) IS NULL) AS bad_values FROM drivers
UNION ALL
SELECT 'lap_times' AS table_name, 'lap' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE lap IS NOT NULL AND TRY_CAST(lap AS INTEGER) IS NULL) AS bad_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'position' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE position IS NOT NULL AND TRY_CAST(position AS INTEGER) IS NULL) AS bad_values FROM lap_times
UNION ALL
SELECT 'pit_stops' AS table_name, 'stop' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE stop IS NOT NULL AND TRY_CAST(stop AS INTEGER) IS NULL) AS bad_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'lap' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE lap IS NOT NULL AND TRY_CAST(lap AS INTEGER) IS NULL) AS bad_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE time IS NOT NULL AND TRY_CAST(time AS TIME) IS NULL) AS bad_values FROM pit_stops
UNION ALL
SELECT 'qualifying' AS table_name, 'number' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE number IS NOT NULL AND TRY_CAST(number AS INTEGER) IS NULL) AS bad_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE position IS NOT NULL AND TRY_CAST(position AS INTEGER) IS NULL) AS bad_values FROM qualifying
UNION ALL
SELECT 'races' AS table_name, 'year' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'round' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE round IS NOT NULL AND TRY_CAST(round AS INTEGER) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE time IS NOT NULL AND TRY_CAST(time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'fp1_time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE fp1_time IS NOT NULL AND TRY_CAST(fp1_time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'fp2_time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE fp2_time IS NOT NULL AND TRY_CAST(fp2_time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'fp3_time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE fp3_time IS NOT NULL AND TRY_CAST(fp3_time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'quali_time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE quali_time IS NOT NULL AND TRY_CAST(quali_time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'sprint_time' AS column_name, 'interval day to second' AS target_type,
       COUNT(*) FILTER (WHERE sprint_time IS NOT NULL AND TRY_CAST(sprint_time AS TIME) IS NULL) AS bad_values FROM races
UNION ALL
SELECT 'results' AS table_name, 'number' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE number IS NOT NULL AND TRY_CAST(number AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE grid IS NOT NULL AND TRY_CAST(grid AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE position IS NOT NULL AND TRY_CAST(position AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionorder' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE positionorder IS NOT NULL AND TRY_CAST(positionorder AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE laps IS NOT NULL AND TRY_CAST(laps AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'rank' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE rank IS NOT NULL AND TRY_CAST(rank AS INTEGER) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestlapspeed' AS column_name, 'double' AS target_type,
       COUNT(*) FILTER (WHERE fastestlapspeed IS NOT NULL AND TRY_CAST(fastestlapspeed AS DOUBLE) IS NULL) AS bad_values FROM results
UNION ALL
SELECT 'seasons' AS table_name, 'year' AS column_name, 'int' AS target_type,
       COUNT(*) FILTER (WHERE year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL) AS bad_values FROM seasons
