SELECT raceid, driverid, CAST(stop AS INTEGER) AS pitstop_number, CAST(lap AS INTEGER) AS lap,
       ((DATE '1970-01-01' + CAST(time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS pitstop_time, duration,
       CAST(milliseconds AS BIGINT) AS milliseconds
FROM pit_stops
