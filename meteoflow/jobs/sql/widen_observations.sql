SELECT station_id, obs_date, obs_minute,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMAX') AS tmax,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'TMIN') AS tmin,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'PRCP') AS prcp,
  arg_max_null(value, ingest_seq) FILTER (WHERE element = 'SNOW') AS snow,
  bool_or(element = 'TMAX') AS has_tmax, bool_or(element = 'TMIN') AS has_tmin,
  bool_or(element = 'PRCP') AS has_prcp, bool_or(element = 'SNOW') AS has_snow
FROM staged_readings GROUP BY station_id, obs_date, obs_minute
