SELECT CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n FROM daily_obs GROUP BY 1
