SELECT r.raceid AS race_id,
       concat(CAST(r.year AS VARCHAR), '-', CAST(r.round AS VARCHAR)) AS race_ref,
       CAST(r.year AS INTEGER) AS race_season, CAST(r.round AS INTEGER) AS race_round,
       c.circuitref AS circuit_ref, r.name AS race_name, r.url AS race_url, r.date AS race_date,
       r.date + CAST(r.time AS TIME) AS race_timestamp,
       r.fp1_date, r.fp1_date + CAST(r.fp1_time AS TIME) AS fp1_timestamp,
       r.fp2_date, r.fp2_date + CAST(r.fp2_time AS TIME) AS fp2_timestamp,
       r.fp3_date, r.fp3_date + CAST(r.fp3_time AS TIME) AS fp3_timestamp,
       r.quali_date AS qualifying_date, r.quali_date + CAST(r.quali_time AS TIME) AS qualifying_timestamp,
       r.sprint_date, r.sprint_date + CAST(r.sprint_time AS TIME) AS sprint_timestamp
FROM races r LEFT JOIN circuits c ON c.circuitid = r.circuitid
