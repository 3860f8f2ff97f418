SELECT * FROM daily_obs QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, obs_minute
  ORDER BY modified_at DESC NULLS LAST, created_at DESC NULLS LAST, tmax DESC NULLS LAST, tmin DESC NULLS LAST, prcp DESC NULLS LAST, snow DESC NULLS LAST) = 1
