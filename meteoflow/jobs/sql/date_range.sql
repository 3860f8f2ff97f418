SELECT min(obs_date) AS first_date, max(obs_date) AS last_date FROM daily_obs
