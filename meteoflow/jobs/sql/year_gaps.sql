SELECT prev_year, year FROM (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM
  (SELECT DISTINCT CAST(year(obs_date) AS INTEGER) AS year FROM daily_obs)) WHERE year - prev_year > 1
