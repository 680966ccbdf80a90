WITH j AS (
    SELECT r.circuitid, l.milliseconds, r.date AS race_date, l.raceid, l.driverid, l.lap
    FROM lap_times l JOIN races r ON r.raceid = l.raceid WHERE l.milliseconds IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY circuitid ORDER BY milliseconds, race_date, raceid, driverid, lap) AS rn
    FROM j
)
SELECT circuitid, milliseconds AS best_ms, raceid, driverid, lap, race_date FROM ranked WHERE rn = 1
