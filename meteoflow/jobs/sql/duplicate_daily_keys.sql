SELECT station_id, obs_date, obs_minute, count(*) AS n FROM daily_obs GROUP BY station_id, obs_date, obs_minute HAVING count(*) > 1
