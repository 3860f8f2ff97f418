SELECT d.station_id, s.name, s.state, d.first_date, d.last_date, d.rows, d.days, d.years FROM (
  SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS rows,
    count(DISTINCT obs_date) AS days, count(DISTINCT year(obs_date)) AS years FROM daily_obs GROUP BY station_id) d
LEFT JOIN station_meta s ON s.station_id = d.station_id
