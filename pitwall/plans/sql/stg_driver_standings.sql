SELECT driverstandingsid, raceid, driverid, CAST(points AS DOUBLE) AS points,
       CAST(position AS INTEGER) AS driver_position, CAST(positiontext AS VARCHAR) AS positiontext,
       CAST(wins AS INTEGER) AS wins
FROM driver_standings
