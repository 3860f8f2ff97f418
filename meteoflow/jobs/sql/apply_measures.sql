WITH w AS (SELECT station_id, obs_date, obs_minute,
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
WHERE w.tmax_seq IS NOT NULL OR w.tmin_seq IS NOT NULL OR w.prcp_seq IS NOT NULL OR w.snow_seq IS NOT NULL
