WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times),
last AS (SELECT raceid, driverid, MAX(lap) AS last_lap FROM l GROUP BY raceid, driverid),
s AS (
    SELECT DISTINCT p.raceid, p.driverid, p.lap
    FROM pit_stops p JOIN last ON last.raceid = p.raceid AND last.driverid = p.driverid
    WHERE p.lap < last.last_lap
),
bounds AS (
    SELECT raceid, driverid, ROW_NUMBER() OVER (PARTITION BY raceid, driverid ORDER BY lap) AS stint,
           COALESCE(LAG(lap) OVER (PARTITION BY raceid, driverid ORDER BY lap) + 1, 1) AS first_lap, lap AS last_lap
    FROM s
    UNION ALL
    SELECT last.raceid, last.driverid, COALESCE(n.cnt, 0) + 1, COALESCE(n.mx + 1, 1), last.last_lap
    FROM last LEFT JOIN (SELECT raceid, driverid, COUNT(*) AS cnt, MAX(lap) AS mx FROM s GROUP BY raceid, driverid) n
      ON n.raceid = last.raceid AND n.driverid = last.driverid
)
SELECT b.raceid, b.driverid, CAST(b.stint AS INTEGER) AS stint, b.first_lap, b.last_lap,
       COUNT(l.lap) AS laps, AVG(l.milliseconds) AS avg_ms
FROM bounds b LEFT JOIN l ON l.raceid = b.raceid AND l.driverid = b.driverid AND l.lap BETWEEN b.first_lap AND b.last_lap
GROUP BY b.raceid, b.driverid, b.stint, b.first_lap, b.last_lap
