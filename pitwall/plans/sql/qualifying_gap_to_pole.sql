WITH q AS (SELECT DISTINCT * FROM qualifying),
t AS (
    SELECT qualifyid, raceid, driverid,
           LEAST(
             CASE WHEN regexp_full_match(q1, '(\d+):([0-5]\d)\.(\d{3})') THEN
               CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
             CASE WHEN regexp_full_match(q2, '(\d+):([0-5]\d)\.(\d{3})') THEN
               CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
             CASE WHEN regexp_full_match(q3, '(\d+):([0-5]\d)\.(\d{3})') THEN
               CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END
           ) AS best_ms
    FROM q
)
SELECT qualifyid, raceid, driverid, best_ms, MIN(best_ms) OVER (PARTITION BY raceid) AS pole_ms,
       best_ms - MIN(best_ms) OVER (PARTITION BY raceid) AS gap_ms
FROM t
