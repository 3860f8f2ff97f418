SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n FROM daily_obs
WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY 1, 2 HAVING count(*) <> 365
