WITH l AS (SELECT DISTINCT raceid, driverid, lap, position FROM lap_times),
m AS (
    SELECT a.raceid, a.position - p.position AS d
    FROM l a JOIN l p ON p.raceid = a.raceid AND p.driverid = a.driverid AND p.lap = a.lap - 1
    WHERE a.position IS NOT NULL AND p.position IS NOT NULL
)
SELECT ra.circuitid, COUNT(*) AS position_changes, AVG(abs(m.d)) AS mean_abs_change
FROM m JOIN races ra ON ra.raceid = m.raceid
GROUP BY ra.circuitid
