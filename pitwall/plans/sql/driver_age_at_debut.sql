WITH f AS (
    SELECT r.driverid, MIN(ra.date) AS first_race_date
    FROM results r JOIN races ra ON ra.raceid = r.raceid GROUP BY r.driverid
), y AS (
    SELECT d.driverid, f.first_race_date, d.dob, date_diff('year', d.dob, f.first_race_date) AS years
    FROM drivers d JOIN f ON f.driverid = d.driverid
)
SELECT driverid, first_race_date,
       CAST(CASE WHEN dob IS NOT NULL THEN
            years - CASE WHEN dob + to_years(CAST(years AS INTEGER)) > first_race_date THEN 1 ELSE 0 END END AS INTEGER) AS age_years
FROM y
