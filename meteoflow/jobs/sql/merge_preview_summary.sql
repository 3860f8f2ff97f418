SELECT 'staged_readings' AS check_name, (SELECT count(*) FROM staged_readings) AS n
UNION ALL SELECT 'new_keys', (SELECT count(*) FROM (SELECT DISTINCT station_id, obs_date, obs_minute FROM staged_readings s WHERE NOT EXISTS
(SELECT 1 FROM daily_obs d WHERE d.station_id = s.station_id AND d.obs_date = s.obs_date AND d.obs_minute IS NOT DISTINCT FROM s.obs_minute)))
UNION ALL SELECT 'updated_rows', (SELECT count(*) FROM (WITH w AS (SELECT station_id, obs_date, obs_minute,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMAX') AS tmax, max(ingest_seq) FILTER (WHERE element = 'TMAX') AS tmax_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMIN') AS tmin, max(ingest_seq) FILTER (WHERE element = 'TMIN') AS tmin_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'PRCP') AS prcp, max(ingest_seq) FILTER (WHERE element = 'PRCP') AS prcp_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'SNOW') AS snow, max(ingest_seq) FILTER (WHERE element = 'SNOW') AS snow_seq
FROM staged_readings GROUP BY station_id, obs_date, obs_minute)
SELECT d.station_id, d.obs_date, d.obs_minute,
  CASE WHEN w.tmax_seq IS NOT NULL THEN w.tmax ELSE d.tmax END AS tmax,
  CASE WHEN w.tmin_seq IS NOT NULL THEN w.tmin ELSE d.tmin END AS tmin,
  CASE WHEN w.prcp_seq IS NOT NULL THEN w.prcp ELSE d.prcp END AS prcp,
  CASE WHEN w.snow_seq IS NOT NULL THEN w.snow ELSE d.snow END AS snow,
  d.created_at, TIMESTAMP '2025-07-01 00:00:00' AS modified_at, d.year
FROM daily_obs d JOIN w ON d.station_id = w.station_id AND d.obs_date = w.obs_date AND d.obs_minute IS NOT DISTINCT FROM w.obs_minute
WHERE w.tmax_seq IS NOT NULL OR w.tmin_seq IS NOT NULL OR w.prcp_seq IS NOT NULL OR w.snow_seq IS NOT NULL))
UNION ALL SELECT 'changed_measures', (SELECT count(*) FROM (WITH w AS (SELECT station_id, obs_date, obs_minute,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMAX') AS tmax, max(ingest_seq) FILTER (WHERE element = 'TMAX') AS tmax_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMIN') AS tmin, max(ingest_seq) FILTER (WHERE element = 'TMIN') AS tmin_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'PRCP') AS prcp, max(ingest_seq) FILTER (WHERE element = 'PRCP') AS prcp_seq,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'SNOW') AS snow, max(ingest_seq) FILTER (WHERE element = 'SNOW') AS snow_seq
FROM staged_readings GROUP BY station_id, obs_date, obs_minute),
j AS (SELECT d.*, w.tmax AS n_tmax, w.tmin AS n_tmin, w.prcp AS n_prcp, w.snow AS n_snow,
  w.tmax_seq, w.tmin_seq, w.prcp_seq, w.snow_seq FROM daily_obs d JOIN w ON d.station_id = w.station_id AND d.obs_date = w.obs_date
  AND d.obs_minute IS NOT DISTINCT FROM w.obs_minute)
SELECT station_id, obs_date, obs_minute, 'TMAX' AS element, tmax AS old_value, n_tmax AS new_value, tmax_seq AS ingest_seq FROM j WHERE tmax_seq IS NOT NULL AND tmax IS DISTINCT FROM n_tmax
UNION ALL SELECT station_id, obs_date, obs_minute, 'TMIN', tmin, n_tmin, tmin_seq FROM j WHERE tmin_seq IS NOT NULL AND tmin IS DISTINCT FROM n_tmin
UNION ALL SELECT station_id, obs_date, obs_minute, 'PRCP', prcp, n_prcp, prcp_seq FROM j WHERE prcp_seq IS NOT NULL AND prcp IS DISTINCT FROM n_prcp
UNION ALL SELECT station_id, obs_date, obs_minute, 'SNOW', snow, n_snow, snow_seq FROM j WHERE snow_seq IS NOT NULL AND snow IS DISTINCT FROM n_snow))
UNION ALL SELECT 'blanked_measures', (SELECT count(*) FROM (WITH win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, obs_minute, element ORDER BY ingest_seq DESC) AS rn
  FROM staged_readings WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')) WHERE rn = 1 AND value IS NULL)
SELECT * FROM (SELECT d.station_id, d.obs_date, d.obs_minute, win.element, win.ingest_seq,
  CASE win.element WHEN 'TMAX' THEN d.tmax WHEN 'TMIN' THEN d.tmin WHEN 'PRCP' THEN d.prcp ELSE d.snow END AS old_value
FROM daily_obs d JOIN win ON d.station_id = win.station_id AND d.obs_date = win.obs_date AND d.obs_minute IS NOT DISTINCT FROM win.obs_minute)
WHERE old_value IS NOT NULL))
