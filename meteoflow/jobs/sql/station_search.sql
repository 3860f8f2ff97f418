SELECT station_id, name, state, CAST(row_number() OVER (ORDER BY name NULLS LAST, station_id) AS INTEGER) AS pos
FROM station_meta WHERE state IN ('CO') AND starts_with(station_id, 'USW') AND starts_with(lower(name), 'e')
