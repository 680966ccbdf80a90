WITH q AS (
    SELECT DISTINCT qualifyid, raceid, driverid, q1, q2, q3, number, position, constructorid FROM qualifying
), t AS (
    SELECT qualifyid, raceid, driverid, session, text,
           CASE WHEN regexp_full_match(text, '[0-9]+:[0-5][0-9][.][0-9]{3}')
                THEN CAST(split_part(text, ':', 1) AS BIGINT) * 60000
                     + CAST(round(CAST(split_part(text, ':', 2) AS DOUBLE) * 1000) AS BIGINT) END AS ms
    FROM q, LATERAL (VALUES (1, q1), (2, q2), (3, q3)) v(session, text)
), s AS (
    SELECT a.qualifyid, a.session, a.raceid, a.driverid, a.ms AS session_ms,
           EXISTS (SELECT 1 FROM t b WHERE b.qualifyid = a.qualifyid AND b.session > a.session AND b.ms IS NOT NULL) AS advanced
    FROM t a WHERE a.session < 3
)
SELECT *, session_ms - cutoff_ms AS gap_ms FROM (
    SELECT *, max(session_ms) FILTER (advanced) OVER (PARTITION BY raceid, session) AS cutoff_ms
    FROM s WHERE advanced OR session_ms IS NOT NULL
)
