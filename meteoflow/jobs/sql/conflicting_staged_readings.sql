SELECT station_id, obs_date, obs_minute, element, count(*) AS readings,
  CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values,
  arg_max_null(value, ingest_seq) AS winning_value
FROM staged_readings GROUP BY station_id, obs_date, obs_minute, element
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
