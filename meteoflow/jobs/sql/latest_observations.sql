SELECT ingest_seq, station_id, obs_date, element, value, mflag, qflag, sflag, obs_minute, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, obs_minute, element ORDER BY ingest_seq DESC) AS rn
  FROM staged_readings) WHERE rn = 1
