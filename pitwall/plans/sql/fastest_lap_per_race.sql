WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times),
b AS (SELECT raceid, MIN(milliseconds) AS best FROM l GROUP BY raceid)
SELECT l.raceid, l.driverid, l.lap, l.milliseconds FROM l JOIN b ON b.raceid = l.raceid AND l.milliseconds = b.best
