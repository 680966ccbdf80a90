SELECT raceid, CAST(year AS INTEGER) AS season, CAST(round AS INTEGER) AS round, circuitid,
       name AS race_name, CAST(date AS DATE) AS race_date,
       ((DATE '1970-01-01' + CAST(time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS race_time, url,
       fp1_date, ((DATE '1970-01-01' + CAST(fp1_time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS fp1_time,
       fp2_date, ((DATE '1970-01-01' + CAST(fp2_time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS fp2_time,
       fp3_date, ((DATE '1970-01-01' + CAST(fp3_time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS fp3_time,
       quali_date, ((DATE '1970-01-01' + CAST(quali_time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS quali_time,
       sprint_date, ((DATE '1970-01-01' + CAST(sprint_time AS TIME)) - TIMESTAMP '1970-01-01 00:00:00') AS sprint_time
FROM races
