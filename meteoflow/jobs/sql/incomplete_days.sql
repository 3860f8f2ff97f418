SELECT station_id, obs_date, count(*) AS n FROM staged_readings GROUP BY station_id, obs_date HAVING count(*) < 4
