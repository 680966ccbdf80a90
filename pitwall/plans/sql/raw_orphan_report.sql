SELECT 'races' AS table_name, 'circuitid' AS column_name, 'circuits' AS parent_table, COUNT(*) AS orphan_rows
FROM races WHERE circuitid IS NOT NULL AND circuitid NOT IN (SELECT circuitid FROM circuits WHERE circuitid IS NOT NULL)
UNION ALL
SELECT 'races' AS table_name, 'year' AS column_name, 'seasons' AS parent_table, COUNT(*) AS orphan_rows
FROM races WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM seasons WHERE year IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM results WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'driverid' AS column_name, 'drivers' AS parent_table, COUNT(*) AS orphan_rows
FROM results WHERE driverid IS NOT NULL AND driverid NOT IN (SELECT driverid FROM drivers WHERE driverid IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'constructorid' AS column_name, 'constructors' AS parent_table, COUNT(*) AS orphan_rows
FROM results WHERE constructorid IS NOT NULL AND constructorid NOT IN (SELECT constructorid FROM constructors WHERE constructorid IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'statusid' AS column_name, 'finish_status' AS parent_table, COUNT(*) AS orphan_rows
FROM results WHERE statusid IS NOT NULL AND statusid NOT IN (SELECT statusid FROM finish_status WHERE statusid IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM qualifying WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'driverid' AS column_name, 'drivers' AS parent_table, COUNT(*) AS orphan_rows
FROM qualifying WHERE driverid IS NOT NULL AND driverid NOT IN (SELECT driverid FROM drivers WHERE driverid IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorid' AS column_name, 'constructors' AS parent_table, COUNT(*) AS orphan_rows
FROM qualifying WHERE constructorid IS NOT NULL AND constructorid NOT IN (SELECT constructorid FROM constructors WHERE constructorid IS NOT NULL)
UNION ALL
SELECT 'driver_standings' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM driver_standings WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'driver_standings' AS table_name, 'driverid' AS column_name, 'drivers' AS parent_table, COUNT(*) AS orphan_rows
FROM driver_standings WHERE driverid IS NOT NULL AND driverid NOT IN (SELECT driverid FROM drivers WHERE driverid IS NOT NULL)
UNION ALL
SELECT 'constructor_standings' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM constructor_standings WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'constructor_standings' AS table_name, 'constructorid' AS column_name, 'constructors' AS parent_table, COUNT(*) AS orphan_rows
FROM constructor_standings WHERE constructorid IS NOT NULL AND constructorid NOT IN (SELECT constructorid FROM constructors WHERE constructorid IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM lap_times WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS table_name, 'driverid' AS column_name, 'drivers' AS parent_table, COUNT(*) AS orphan_rows
FROM lap_times WHERE driverid IS NOT NULL AND driverid NOT IN (SELECT driverid FROM drivers WHERE driverid IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceid' AS column_name, 'races' AS parent_table, COUNT(*) AS orphan_rows
FROM pit_stops WHERE raceid IS NOT NULL AND raceid NOT IN (SELECT raceid FROM races WHERE raceid IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverid' AS column_name, 'drivers' AS parent_table, COUNT(*) AS orphan_rows
FROM pit_stops WHERE driverid IS NOT NULL AND driverid NOT IN (SELECT driverid FROM drivers WHERE driverid IS NOT NULL)
