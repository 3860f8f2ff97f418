WITH f AS (SELECT request_id, station_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.temperatureMax') = 'ARRAY' AND json_type(payload, '$.temperatureMax[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(payload, '$.temperatureMax[0]') AS DOUBLE) END AS forecast_f, CAST(fetched_at AS DATE) AS fd FROM forecast_payloads),
f2 AS (SELECT * FROM f WHERE station_id IS NOT NULL AND forecast_f IS NOT NULL),
h AS (SELECT station_id, obs_date, CAST(tmax * 0.18 + 32 AS DECIMAL(7,2)) AS tf FROM daily_obs WHERE tmax IS NOT NULL AND tmin IS NOT NULL)
SELECT f2.request_id, f2.station_id, f2.forecast_f, count(DISTINCT year(h.obs_date)) AS years, max(h.tf) AS hist_max_f,
  avg(CAST(h.tf AS DOUBLE)) AS hist_mean_f, count(*) FILTER (WHERE CAST(h.tf AS DOUBLE) < f2.forecast_f) AS warmer_than
FROM f2 LEFT JOIN h ON h.station_id = f2.station_id AND month(h.obs_date) = month(f2.fd) AND day(h.obs_date) = day(f2.fd)
  AND year(h.obs_date) < year(f2.fd)
GROUP BY f2.request_id, f2.station_id, f2.forecast_f
