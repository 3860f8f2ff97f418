SELECT r.station_id, r.obs_date FROM staged_readings r
WHERE NOT EXISTS (SELECT 1 FROM staged_readings t WHERE t.element = 'TMIN' AND t.station_id = r.station_id AND t.obs_date = r.obs_date)
