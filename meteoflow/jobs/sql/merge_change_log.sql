WITH w AS (SELECT station_id, obs_date, obs_minute,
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
UNION ALL SELECT station_id, obs_date, obs_minute, 'SNOW', snow, n_snow, snow_seq FROM j WHERE snow_seq IS NOT NULL AND snow IS DISTINCT FROM n_snow
