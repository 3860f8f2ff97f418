SELECT 'staged_rows' AS check_name, (SELECT count(*) FROM staged_readings) AS n
UNION ALL SELECT 'daily_rows', (SELECT count(*) FROM daily_obs)
UNION ALL SELECT 'measurement_flagged', (SELECT count(*) FROM staged_readings WHERE mflag IS NOT NULL)
UNION ALL SELECT 'quality_flagged', (SELECT count(*) FROM staged_readings WHERE qflag IS NOT NULL)
UNION ALL SELECT 'incomplete_days', (SELECT count(*) FROM (SELECT 1 FROM staged_readings GROUP BY station_id, obs_date HAVING count(*) < 4))
UNION ALL SELECT 'days_missing_tmin', (SELECT count(*) FROM staged_readings r WHERE NOT EXISTS
  (SELECT 1 FROM staged_readings t WHERE t.element = 'TMIN' AND t.station_id = r.station_id AND t.obs_date = r.obs_date))
UNION ALL SELECT 'duplicate_daily_keys', (SELECT count(*) FROM (SELECT 1 FROM daily_obs GROUP BY station_id, obs_date, obs_minute HAVING count(*) > 1))
UNION ALL SELECT 'incomplete_years', (SELECT count(*) FROM (SELECT 1 FROM daily_obs WHERE tmax IS NOT NULL AND tmin IS NOT NULL
  GROUP BY station_id, year(obs_date) HAVING count(*) <> 365))
