WITH w AS (
    SELECT ra.year AS season, r.driverid, COUNT(*) AS wins
    FROM results r JOIN races ra ON ra.raceid = r.raceid WHERE r.position = 1
    GROUP BY ra.year, r.driverid
), ranked AS (
    SELECT season, driverid, wins, CAST(RANK() OVER (PARTITION BY season ORDER BY wins DESC) AS INTEGER) AS win_rank FROM w
)
SELECT * FROM ranked WHERE win_rank <= 3
