WITH h AS (SELECT d.station_id, s.name, s.state, d.obs_date, d.obs_minute, CAST(d.tmax * 0.18 + 32 AS DECIMAL(7,2)) AS tmax_f, CAST(d.tmin * 0.18 + 32 AS DECIMAL(7,2)) AS tmin_f,
  CAST((CAST(d.tmax AS BIGINT) + d.tmin) * 0.09 + 32 AS DECIMAL(7,2)) AS tavg_f
FROM daily_obs d JOIN station_meta s ON s.station_id = d.station_id
WHERE s.state = 'CO' AND d.tmax IS NOT NULL AND d.tmin IS NOT NULL AND month(d.obs_date) = 1 AND day(d.obs_date) = 24 AND d.station_id NOT IN ('USC90000001'))
SELECT name AS series, station_id, obs_date, CAST(tmax_f AS DOUBLE) AS temp_f FROM h
UNION ALL SELECT DISTINCT 'Today', station_id, obs_date, CAST(41.0 AS DOUBLE) FROM h WHERE station_id = 'USW80000001'
