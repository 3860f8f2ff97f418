WITH win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, obs_minute, element ORDER BY ingest_seq DESC) AS rn
  FROM staged_readings WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')) WHERE rn = 1 AND value IS NULL)
SELECT * FROM (SELECT d.station_id, d.obs_date, d.obs_minute, win.element, win.ingest_seq,
  CASE win.element WHEN 'TMAX' THEN d.tmax WHEN 'TMIN' THEN d.tmin WHEN 'PRCP' THEN d.prcp ELSE d.snow END AS old_value
FROM daily_obs d JOIN win ON d.station_id = win.station_id AND d.obs_date = win.obs_date AND d.obs_minute IS NOT DISTINCT FROM win.obs_minute)
WHERE old_value IS NOT NULL
