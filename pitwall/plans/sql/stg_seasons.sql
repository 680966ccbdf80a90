SELECT CAST(year AS INTEGER) AS season, url FROM seasons
