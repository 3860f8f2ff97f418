SELECT element, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS null_values,
count(DISTINCT station_id) AS stations FROM staged_readings GROUP BY element
