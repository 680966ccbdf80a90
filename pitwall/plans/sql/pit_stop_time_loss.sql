WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times),
m AS (SELECT raceid, driverid, median(milliseconds) AS median_lap_ms FROM l GROUP BY raceid, driverid),
s AS (SELECT DISTINCT raceid, driverid, stop, lap FROM pit_stops)
SELECT s.raceid, s.driverid, s.stop, s.lap, i.milliseconds AS in_lap_ms, o.milliseconds AS out_lap_ms,
       CAST(m.median_lap_ms AS DOUBLE) AS median_lap_ms,
       i.milliseconds + o.milliseconds - 2 * m.median_lap_ms AS time_loss_ms
FROM s
LEFT JOIN l i ON i.raceid = s.raceid AND i.driverid = s.driverid AND i.lap = s.lap
LEFT JOIN l o ON o.raceid = s.raceid AND o.driverid = s.driverid AND o.lap = s.lap + 1
LEFT JOIN m ON m.raceid = s.raceid AND m.driverid = s.driverid
