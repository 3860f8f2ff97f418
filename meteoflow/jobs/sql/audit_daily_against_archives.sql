WITH listed AS (SELECT DISTINCT regexp_replace(station_id, '^[\s\v]+|[\s\v]+$', '', 'g') AS station_id FROM station_cohorts WHERE cohort = 'collect'), s AS (SELECT file_name, line_no, line, landed_at, string_split(line, ',') AS f FROM obs_lines),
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
  WHEN length(mflag) > 1 OR length(qflag) > 1 OR length(sflag) > 1 THEN 'flag' END AS problem FROM q),
c AS (SELECT *, (field_count >= 3 AND station_id IN (SELECT station_id FROM listed) AND element IN ('SNOW', 'PRCP', 'TMIN', 'TMAX')) AS kept,
  station_id IN (SELECT station_id FROM station_meta WHERE station_id IS NOT NULL) AS known FROM parsed),
v AS (SELECT *, CASE WHEN field_count < 3 THEN 'fields' WHEN kept AND problem IS NOT NULL THEN problem
  WHEN kept AND NOT known THEN 'station' END AS reason FROM c),
wanted AS (SELECT station_id, obs_date, coalesce(obs_minute, -1) AS minute, arg_max(value, (file_name, line_no)) FILTER (element = 'TMAX') AS w_tmax, arg_max(value, (file_name, line_no)) FILTER (element = 'TMIN') AS w_tmin, arg_max(value, (file_name, line_no)) FILTER (element = 'PRCP') AS w_prcp, arg_max(value, (file_name, line_no)) FILTER (element = 'SNOW') AS w_snow
  FROM v WHERE kept AND file_name LIKE '%.gz' AND file_name NOT IN (SELECT file_name FROM v WHERE reason IS NOT NULL) GROUP BY ALL),
both_sides AS (SELECT coalesce(d.station_id, w.station_id) AS station_id, coalesce(d.obs_date, w.obs_date) AS obs_date, coalesce(w.minute, d.obs_minute, -1) AS minute,
  w.station_id IS NOT NULL AS expected, d.station_id IS NOT NULL AS stored, (w_tmax IS NULL OR coalesce(tmax = w_tmax, false)) AND (w_tmin IS NULL OR coalesce(tmin = w_tmin, false)) AND (w_prcp IS NULL OR coalesce(prcp = w_prcp, false)) AND (w_snow IS NULL OR coalesce(snow = w_snow, false)) AS holds
  FROM daily_obs d FULL JOIN wanted w ON d.station_id = w.station_id AND d.obs_date = w.obs_date AND coalesce(d.obs_minute, -1) = w.minute),
keys AS (SELECT station_id, obs_date, minute, bool_or(expected) AS expected, bool_or(stored) AS stored, bool_and(holds) AS holds FROM both_sides GROUP BY ALL)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) FILTER (expected AND stored AND holds) AS same, count(*) FILTER (expected AND stored AND NOT holds) AS different,
  count(*) FILTER (expected AND NOT stored) AS missing, count(*) FILTER (NOT expected) AS extra
FROM keys GROUP BY ALL
