SELECT station_id, obs_date, CAST(count(DISTINCT obs_minute) + max(CASE WHEN obs_minute IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS times,
count(*) AS rows FROM daily_obs GROUP BY station_id, obs_date
HAVING count(DISTINCT obs_minute) + max(CASE WHEN obs_minute IS NULL THEN 1 ELSE 0 END) > 1
