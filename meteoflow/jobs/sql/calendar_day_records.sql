SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day,
  max(tmax) AS record_high, CAST(arg_min(year(obs_date), (-tmax, year(obs_date))) FILTER (WHERE tmax IS NOT NULL) AS INTEGER) AS record_high_year,
  min(tmin) AS record_low, CAST(arg_min(year(obs_date), (tmin, year(obs_date))) FILTER (WHERE tmin IS NOT NULL) AS INTEGER) AS record_low_year,
  count(DISTINCT year(obs_date)) FILTER (WHERE tmax IS NOT NULL) AS years
FROM daily_obs WHERE tmax IS NOT NULL OR tmin IS NOT NULL GROUP BY 1, 2, 3
