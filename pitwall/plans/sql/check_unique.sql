WITH dr AS (
    SELECT r.raceid, concat(CAST(r.year AS VARCHAR), '-', CAST(r.round AS VARCHAR)) AS race_ref
    FROM races r LEFT JOIN circuits c ON c.circuitid = r.circuitid
), f AS (
    SELECT md5(concat_ws('-', COALESCE(dr.race_ref, '_dbt_utils_surrogate_key_null_'),
                              COALESCE(d.driverref, '_dbt_utils_surrogate_key_null_'),
                              CAST(l.lap AS VARCHAR))) AS lap_ref
    FROM lap_times l LEFT JOIN dr ON dr.raceid = l.raceid LEFT JOIN drivers d ON d.driverid = l.driverid
)
SELECT lap_ref AS unique_field, COUNT(*) AS n_records FROM f
WHERE lap_ref IS NOT NULL GROUP BY lap_ref HAVING COUNT(*) > 1
