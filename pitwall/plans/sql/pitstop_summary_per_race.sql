WITH p AS (SELECT DISTINCT * FROM pit_stops)
SELECT raceid, COUNT(*) AS stops, COUNT(DISTINCT driverid) AS drivers, MIN(milliseconds) AS min_ms,
       MAX(milliseconds) AS max_ms, AVG(milliseconds / 1000.0) AS avg_seconds
FROM p GROUP BY raceid
