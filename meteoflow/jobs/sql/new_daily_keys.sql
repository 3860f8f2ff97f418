SELECT DISTINCT station_id, obs_date, obs_minute FROM staged_readings s WHERE NOT EXISTS
(SELECT 1 FROM daily_obs d WHERE d.station_id = s.station_id AND d.obs_date = s.obs_date AND d.obs_minute IS NOT DISTINCT FROM s.obs_minute)
