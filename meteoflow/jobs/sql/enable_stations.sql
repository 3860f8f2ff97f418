SELECT station_id, latitude, longitude, elevation, state, name, gsn_flag, hcn_crn_flag, wmo_id,
  CASE WHEN station_id IN (SELECT regexp_replace(station_id, '^[\s\v]+|[\s\v]+$', '', 'g') FROM station_cohorts WHERE cohort = 'enable') THEN TRUE ELSE enabled END AS enabled
FROM station_meta
