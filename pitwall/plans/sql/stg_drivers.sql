SELECT driverid, driverref, CAST(number AS INTEGER) AS driver_number, code, forename, surname,
       CAST(dob AS DATE) AS dob, nationality, url
FROM drivers
