WITH e AS (
    SELECT r.raceid, r.constructorid, r.driverid, ra.year AS season, MIN(r.positionorder) AS po
    FROM results r JOIN races ra ON ra.raceid = r.raceid
    GROUP BY r.raceid, r.constructorid, r.driverid, ra.year
)
SELECT a.season, a.constructorid, a.driverid AS driver_a, b.driverid AS driver_b, COUNT(*) AS races,
       COUNT(*) FILTER (WHERE a.po < b.po) AS a_ahead, COUNT(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM e a JOIN e b ON a.raceid = b.raceid AND a.constructorid = b.constructorid AND a.driverid < b.driverid
GROUP BY a.season, a.constructorid, a.driverid, b.driverid
