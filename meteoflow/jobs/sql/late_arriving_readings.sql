SELECT ingest_seq, station_id, obs_date, element, CAST(CAST(created_at AS DATE) - obs_date AS INTEGER) AS lag_days
FROM staged_readings WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) - obs_date > 30
