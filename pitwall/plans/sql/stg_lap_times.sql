SELECT raceid, driverid, CAST(lap AS INTEGER) AS lap, CAST(position AS INTEGER) AS race_position,
       time AS lap_time, CAST(milliseconds AS BIGINT) AS lap_milliseconds
FROM lap_times
