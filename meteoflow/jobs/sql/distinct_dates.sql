SELECT 'staged_readings' AS table_name, count(DISTINCT obs_date) AS n_dates FROM staged_readings
UNION ALL SELECT 'daily_obs', count(DISTINCT obs_date) FROM daily_obs
