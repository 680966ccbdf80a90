WITH t AS (
    SELECT ra.year AS season, r.driverid, COALESCE(SUM(r.points), 0.0) AS points,
           COUNT(*) FILTER (WHERE r.position = 1) AS wins
    FROM results r JOIN races ra ON ra.raceid = r.raceid GROUP BY ra.year, r.driverid
)
SELECT season, driverid, points, wins,
       CAST(RANK() OVER (PARTITION BY season ORDER BY points DESC, wins DESC) AS INTEGER) AS season_rank
FROM t
