SELECT * FROM daily_obs WHERE station_id = 'USW80000001' AND year(obs_date) = 2024
AND tmax IS NOT NULL AND tmin IS NOT NULL ORDER BY obs_date, obs_minute NULLS LAST
