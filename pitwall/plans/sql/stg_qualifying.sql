SELECT qualifyid, raceid, driverid, constructorid, CAST(number AS INTEGER) AS driver_number,
       CAST(position AS INTEGER) AS qualifying_position, q1, q2, q3
FROM qualifying
