SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  count(DISTINCT obs_date) AS days, count(*) AS rows, avg(CAST(CAST(tmax * 0.18 + 32 AS DECIMAL(7,2)) AS DOUBLE)) AS mean_tmax_f, avg(CAST(CAST(tmin * 0.18 + 32 AS DECIMAL(7,2)) AS DOUBLE)) AS mean_tmin_f,
  max(CAST(tmax * 0.18 + 32 AS DECIMAL(7,2))) AS max_tmax_f, min(CAST(tmin * 0.18 + 32 AS DECIMAL(7,2))) AS min_tmin_f
FROM daily_obs WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY 1, 2, 3
