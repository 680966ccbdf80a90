SELECT resultid, raceid, driverid, grid, position, grid - position AS gain
FROM results WHERE grid > 0 AND position IS NOT NULL
