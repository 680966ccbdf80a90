WITH p AS (
    SELECT r.driverid, ra.year AS season, ra.round, COALESCE(SUM(r.points), 0.0) AS round_points
    FROM results r JOIN races ra ON ra.raceid = r.raceid
    GROUP BY r.driverid, ra.year, ra.round
)
SELECT driverid, season, round, round_points,
       SUM(round_points) OVER (PARTITION BY driverid, season ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS season_points
FROM p
