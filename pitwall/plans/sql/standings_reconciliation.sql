WITH ds AS (SELECT DISTINCT * FROM driver_standings),
s AS (SELECT ds.*, ra.year, ra.round FROM ds JOIN races ra ON ra.raceid = ds.raceid),
rp AS (SELECT r.driverid, ra.year, ra.round, r.points FROM results r JOIN races ra ON ra.raceid = r.raceid),
c AS (
    SELECT s.driverstandingsid, s.raceid, s.driverid, s.points AS standing_points,
           COALESCE((SELECT SUM(rp.points) FROM rp WHERE rp.driverid = s.driverid AND rp.year = s.year AND rp.round <= s.round), 0.0) AS computed_points
    FROM s
)
SELECT * FROM c WHERE standing_points IS NULL OR abs(standing_points - computed_points) > 0.001
