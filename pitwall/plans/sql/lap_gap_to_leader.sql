WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times),
c AS (
    SELECT raceid, driverid, lap,
           CAST(SUM(milliseconds) OVER (PARTITION BY raceid, driverid ORDER BY lap
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_ms
    FROM l
)
SELECT raceid, driverid, lap, cumulative_ms,
       cumulative_ms - MIN(cumulative_ms) OVER (PARTITION BY raceid, lap) AS gap_ms
FROM c
