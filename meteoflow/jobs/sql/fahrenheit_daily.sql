SELECT station_id, obs_date, obs_minute, CAST(tmax * 0.18 + 32 AS DECIMAL(7,2)) AS tmax_f, CAST(tmin * 0.18 + 32 AS DECIMAL(7,2)) AS tmin_f, CAST((CAST(tmax AS BIGINT) + tmin) * 0.09 + 32 AS DECIMAL(7,2)) AS tavg_f FROM daily_obs
