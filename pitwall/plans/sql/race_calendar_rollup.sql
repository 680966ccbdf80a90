WITH j AS (SELECT r.year, c.country FROM races r LEFT JOIN circuits c ON c.circuitid = r.circuitid)
SELECT CASE GROUPING(country, year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'all' END AS grouping_level,
       country, year, COUNT(*) AS races
FROM j GROUP BY ROLLUP (country, year)
