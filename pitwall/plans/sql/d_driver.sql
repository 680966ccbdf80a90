WITH totals AS (
    SELECT res.driverid, MIN(ra.date) AS first_race_date, MAX(ra.date) AS most_recent_race_date,
           COUNT(DISTINCT res.raceid) AS career_races, SUM(res.points) AS career_points,
           CAST(SUM(res.laps) AS BIGINT) AS career_laps
    FROM results res JOIN races ra ON ra.raceid = res.raceid
    GROUP BY res.driverid
)
SELECT d.driverid AS driver_id, d.driverref AS driver_ref, d.surname AS driver_second_name,
       d.forename AS driver_first_name, concat(d.forename, ' ', d.surname) AS driver_full_name,
       d.code AS driver_code, CAST(d.number AS INTEGER) AS driver_number, d.dob AS driver_date_of_birth,
       d.nationality AS driver_nationality, d.url AS driver_url, t.first_race_date, t.most_recent_race_date,
       COALESCE(t.career_races, 0) AS career_races, COALESCE(t.career_points, 0.0) AS career_points,
       COALESCE(t.career_laps, 0) AS career_laps
FROM drivers d LEFT JOIN totals t ON t.driverid = d.driverid
