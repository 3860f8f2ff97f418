SELECT * FROM (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n,
  CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END AS expected
FROM daily_obs WHERE tmax IS NOT NULL AND tmin IS NOT NULL GROUP BY 1, 2, 4) WHERE n <> expected
