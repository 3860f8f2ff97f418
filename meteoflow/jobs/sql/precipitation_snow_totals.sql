SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(sum(prcp) AS BIGINT) AS prcp_total,
  CAST(sum(snow) AS BIGINT) AS snow_total, count(*) FILTER (WHERE prcp > 0) AS prcp_days, count(*) FILTER (WHERE snow > 0) AS snow_days,
  count(DISTINCT obs_date) FILTER (WHERE prcp IS NOT NULL) AS reported_days
FROM daily_obs GROUP BY 1, 2
