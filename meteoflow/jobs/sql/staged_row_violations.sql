SELECT ingest_seq, reason FROM (
  SELECT ingest_seq, 'null_key' AS reason FROM staged_readings WHERE station_id IS NULL OR obs_date IS NULL OR element IS NULL
  UNION ALL SELECT ingest_seq, 'station_length' FROM staged_readings WHERE length(station_id) > 11
  UNION ALL SELECT ingest_seq, 'element_length' FROM staged_readings WHERE length(element) > 4
  UNION ALL SELECT ingest_seq, 'value_range' FROM staged_readings WHERE value < -99999 OR value > 99999
  UNION ALL SELECT ingest_seq, 'flag_length' FROM staged_readings WHERE length(mflag) > 1 OR length(qflag) > 1 OR length(sflag) > 1
  UNION ALL SELECT ingest_seq, 'minute_range' FROM staged_readings WHERE obs_minute < 0 OR obs_minute > 1440
  UNION ALL SELECT ingest_seq, 'repeated_seq' FROM staged_readings WHERE ingest_seq IN
    (SELECT ingest_seq FROM staged_readings WHERE ingest_seq IS NOT NULL GROUP BY ingest_seq HAVING count(*) > 1)
)
