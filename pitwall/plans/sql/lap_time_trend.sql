WITH l AS (SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times)
SELECT raceid, driverid, COUNT(*) FILTER (lap <> 1) AS laps,
       CASE WHEN COUNT(DISTINCT lap) FILTER (lap <> 1) >= 2
            THEN regr_slope(milliseconds, lap) FILTER (lap <> 1) END AS slope_ms_per_lap
FROM l GROUP BY raceid, driverid
