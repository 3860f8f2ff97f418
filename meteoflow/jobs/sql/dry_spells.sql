WITH dry AS (SELECT station_id, obs_date FROM daily_obs GROUP BY ALL HAVING bool_and(prcp = 0)),
runs AS (SELECT *, date_diff('day', DATE '1900-01-01', obs_date) - row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS run FROM dry)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY station_id, run HAVING count(*) >= 14
