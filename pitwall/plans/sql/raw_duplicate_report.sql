SELECT 'circuits' AS table_name, (SELECT COUNT(*) FROM circuits) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM circuits)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT circuitid FROM circuits WHERE circuitid IS NOT NULL GROUP BY circuitid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'finish_status' AS table_name, (SELECT COUNT(*) FROM finish_status) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM finish_status)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT statusid FROM finish_status WHERE statusid IS NOT NULL GROUP BY statusid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'seasons' AS table_name, (SELECT COUNT(*) FROM seasons) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM seasons)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT year FROM seasons WHERE year IS NOT NULL GROUP BY year HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'constructors' AS table_name, (SELECT COUNT(*) FROM constructors) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM constructors)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT constructorid FROM constructors WHERE constructorid IS NOT NULL GROUP BY constructorid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'drivers' AS table_name, (SELECT COUNT(*) FROM drivers) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM drivers)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT driverid FROM drivers WHERE driverid IS NOT NULL GROUP BY driverid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'races' AS table_name, (SELECT COUNT(*) FROM races) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM races)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT raceid FROM races WHERE raceid IS NOT NULL GROUP BY raceid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'results' AS table_name, (SELECT COUNT(*) FROM results) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM results)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT raceid, driverid FROM results WHERE raceid IS NOT NULL AND driverid IS NOT NULL GROUP BY raceid, driverid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'qualifying' AS table_name, (SELECT COUNT(*) FROM qualifying) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM qualifying)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT qualifyid FROM qualifying WHERE qualifyid IS NOT NULL GROUP BY qualifyid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'driver_standings' AS table_name, (SELECT COUNT(*) FROM driver_standings) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM driver_standings)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT driverstandingsid FROM driver_standings WHERE driverstandingsid IS NOT NULL GROUP BY driverstandingsid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'constructor_standings' AS table_name, (SELECT COUNT(*) FROM constructor_standings) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM constructor_standings)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT constructorstandingsid FROM constructor_standings WHERE constructorstandingsid IS NOT NULL GROUP BY constructorstandingsid HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'lap_times' AS table_name, (SELECT COUNT(*) FROM lap_times) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT raceid, driverid, lap FROM lap_times WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL GROUP BY raceid, driverid, lap HAVING COUNT(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'pit_stops' AS table_name, (SELECT COUNT(*) FROM pit_stops) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS distinct_rows,
       (SELECT COUNT(*) FROM (SELECT raceid, driverid, stop FROM pit_stops WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND stop IS NOT NULL GROUP BY raceid, driverid, stop HAVING COUNT(*) > 1)) AS repeated_keys
