WITH rs AS (SELECT r.* , ra.year AS season FROM results r JOIN races ra ON ra.raceid = r.raceid),
t AS (
    SELECT constructorid, season, COUNT(*) AS entries, COUNT(*) FILTER (WHERE positiontext = 'R') AS retirements
    FROM rs GROUP BY constructorid, season
),
s AS (
    SELECT constructorid, season, statusid, COUNT(*) AS n FROM rs WHERE positiontext = 'R'
    GROUP BY constructorid, season, statusid
),
top AS (
    SELECT constructorid, season, statusid,
           ROW_NUMBER() OVER (PARTITION BY constructorid, season ORDER BY n DESC, statusid) AS rk
    FROM s
)
SELECT t.constructorid, t.season, t.entries, t.retirements, t.retirements / t.entries AS retirement_share,
       fs.status AS top_retirement_status
FROM t LEFT JOIN top ON top.constructorid = t.constructorid AND top.season = t.season AND top.rk = 1
LEFT JOIN finish_status fs ON fs.statusid = top.statusid
