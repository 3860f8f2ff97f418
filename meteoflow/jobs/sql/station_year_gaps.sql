SELECT station_id, prev_year, year FROM (SELECT station_id, year, lag(year) OVER (PARTITION BY station_id ORDER BY year) AS prev_year FROM
  (SELECT DISTINCT station_id, CAST(year(obs_date) AS INTEGER) AS year FROM daily_obs)) WHERE year - prev_year > 1
