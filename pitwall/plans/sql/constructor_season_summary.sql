SELECT r.constructorid, ra.year AS season, COUNT(*) AS entries, COUNT(DISTINCT r.raceid) AS races,
       COUNT(DISTINCT r.driverid) AS drivers, COALESCE(SUM(r.points), 0.0) AS points,
       COUNT(*) FILTER (WHERE r.position = 1) AS wins
FROM results r JOIN races ra ON ra.raceid = r.raceid
GROUP BY r.constructorid, ra.year
