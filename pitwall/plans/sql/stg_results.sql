SELECT resultid, raceid, driverid, constructorid, CAST(number AS INTEGER) AS driver_number,
       CAST(grid AS INTEGER) AS grid, CAST(position AS INTEGER) AS result_position, positiontext,
       CAST(positionorder AS INTEGER) AS positionorder, CAST(points AS DOUBLE) AS points,
       CAST(laps AS INTEGER) AS laps, time, CAST(milliseconds AS BIGINT) AS milliseconds,
       fastestlap, CAST(rank AS INTEGER) AS fastestlap_rank, fastestlaptime,
       CAST(fastestlapspeed AS DOUBLE) AS fastestlapspeed, statusid
FROM results
