WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times)
SELECT a.raceid, a.driverid, a.lap, a.milliseconds, p.milliseconds AS prev_ms, a.milliseconds - p.milliseconds AS delta_ms
FROM l a LEFT JOIN l p ON p.raceid = a.raceid AND p.driverid = a.driverid AND p.lap = a.lap - 1
