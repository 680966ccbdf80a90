SELECT r.driverid, ra.year AS season, COUNT(*) AS entries, COUNT(DISTINCT r.raceid) AS races,
       COALESCE(SUM(r.points), 0.0) AS points, COUNT(*) FILTER (WHERE r.position = 1) AS wins,
       COUNT(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums, COUNT(r.position) AS classified,
       MIN(r.position) AS best_position, CAST(SUM(r.laps) AS BIGINT) AS laps
FROM results r JOIN races ra ON ra.raceid = r.raceid
GROUP BY r.driverid, ra.year
