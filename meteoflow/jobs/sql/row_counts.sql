SELECT 'obs_lines' AS table_name, count(*) AS n FROM obs_lines
UNION ALL SELECT 'staged_readings', count(*) FROM staged_readings
UNION ALL SELECT 'daily_obs', count(*) FROM daily_obs
UNION ALL SELECT 'station_meta', count(*) FROM station_meta
