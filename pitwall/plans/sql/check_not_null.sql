WITH dr AS (
    SELECT r.raceid, concat(CAST(r.year AS VARCHAR), '-', CAST(r.round AS VARCHAR)) AS race_ref, r.date AS race_date
    FROM races r LEFT JOIN circuits c ON c.circuitid = r.circuitid
), f AS (
    SELECT dr.race_ref, dr.race_date, d.driverref AS driver_ref, l.lap AS lap_number
    FROM lap_times l LEFT JOIN dr ON dr.raceid = l.raceid LEFT JOIN drivers d ON d.driverid = l.driverid
)
SELECT 'lap_ref' AS column_name, CAST(0 AS BIGINT) AS failures
UNION ALL SELECT 'race_date', COUNT(*) FILTER (WHERE race_date IS NULL) FROM f
UNION ALL SELECT 'race_ref', COUNT(*) FILTER (WHERE race_ref IS NULL) FROM f
UNION ALL SELECT 'driver_ref', COUNT(*) FILTER (WHERE driver_ref IS NULL) FROM f
UNION ALL SELECT 'lap_number', COUNT(*) FILTER (WHERE lap_number IS NULL) FROM f
