WITH s AS (SELECT file_name, line_no, line, landed_at, string_split(line, ',') AS f FROM obs_lines),
t AS (SELECT file_name, line_no, line, landed_at, CAST(len(f) AS INTEGER) AS field_count,
  regexp_replace(f[1], '^[\s\v]+|[\s\v]+$', '', 'g') AS station_id, regexp_replace(f[2], '^[\s\v]+|[\s\v]+$', '', 'g') AS date_text, regexp_replace(f[3], '^[\s\v]+|[\s\v]+$', '', 'g') AS element,
  coalesce(regexp_replace(f[4], '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS value_text, nullif(regexp_replace(f[5], '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS mflag, nullif(regexp_replace(f[6], '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS qflag,
  nullif(regexp_replace(f[7], '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS sflag, nullif(regexp_replace(f[8], '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS time_text FROM s),
p AS (SELECT *,
  CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END AS obs_date,
  CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN
    round(TRY_CAST(value_text AS DECIMAL(38,12)), 0) END AS num,
  CASE WHEN regexp_full_match(time_text, '[0-9]{4}') AND TRY_CAST(substr(time_text, 3, 2) AS INTEGER) <= 59
    AND TRY_CAST(substr(time_text, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time_text, 3, 2) AS INTEGER) <= 1440
    THEN TRY_CAST(substr(time_text, 1, 2) AS INTEGER) * 60 + TRY_CAST(substr(time_text, 3, 2) AS INTEGER) END AS obs_minute
  FROM t),
q AS (SELECT *, CASE WHEN abs(num) <= 99999 THEN CAST(num AS INTEGER) END AS value FROM p),
parsed AS (SELECT *, CASE WHEN field_count < 8 THEN 'fields' WHEN obs_date IS NULL THEN 'date' WHEN value IS NULL THEN 'value'
  WHEN time_text IS NOT NULL AND obs_minute IS NULL THEN 'time'
  WHEN length(mflag) > 1 OR length(qflag) > 1 OR length(sflag) > 1 THEN 'flag' END AS problem FROM q)
SELECT file_name, line_no, station_id, obs_date, element, value, mflag, qflag, sflag, obs_minute, field_count, problem FROM parsed
