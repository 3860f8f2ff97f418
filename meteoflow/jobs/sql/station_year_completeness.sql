WITH y AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
  count(DISTINCT obs_date) FILTER (tmax IS NOT NULL AND tmin IS NOT NULL) AS days FROM daily_obs GROUP BY ALL),
s AS (SELECT *, CAST(date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS INTEGER) AS year_days FROM y)
SELECT station_id, year, days, year_days, days / year_days AS share,
  CAST(rank() OVER (PARTITION BY year ORDER BY days DESC) AS INTEGER) AS year_rank FROM s
