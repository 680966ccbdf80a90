SELECT r.raceid, r.driverid, any_value(c.year) AS season, COUNT(*) AS entries, MIN(r.position) AS best_position,
       SUM(r.points) AS points,
       COALESCE((SELECT SUM(points) FROM sprint_results s WHERE s.raceid = r.raceid AND s.driverid = r.driverid), 0) AS sprint_points,
       (SELECT MIN(position) FROM qualifying q WHERE q.raceid = r.raceid AND q.driverid = r.driverid) AS qualifying_position,
       COALESCE(any_value(l.n), 0) AS laps_timed, any_value(l.total) AS race_ms, any_value(l.best) AS best_lap_ms,
       COALESCE(any_value(p.n), 0) AS stops, any_value(p.total) AS pit_ms
FROM results r JOIN races c ON c.raceid = r.raceid
LEFT JOIN (SELECT raceid, driverid, COUNT(*) AS n, SUM(milliseconds) AS total, MIN(milliseconds) AS best
           FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL) l ON l.raceid = r.raceid AND l.driverid = r.driverid
LEFT JOIN (SELECT raceid, driverid, COUNT(*) AS n, SUM(milliseconds) AS total
           FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL) p ON p.raceid = r.raceid AND p.driverid = r.driverid
GROUP BY r.raceid, r.driverid
