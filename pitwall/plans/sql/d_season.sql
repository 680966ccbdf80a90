SELECT CAST(year AS INTEGER) AS season, url AS season_url FROM seasons
