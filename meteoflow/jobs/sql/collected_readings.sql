WITH listed AS (SELECT DISTINCT regexp_replace(station_id, '^[\s\v]+|[\s\v]+$', '', 'g') AS station_id FROM station_cohorts WHERE cohort = 'collect'),
s AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM obs_lines),
t AS (SELECT file_name, line_no, len(f) AS n, regexp_replace(f[1], '^[\s\v]+|[\s\v]+$', '', 'g') AS station_id, regexp_replace(f[3], '^[\s\v]+|[\s\v]+$', '', 'g') AS element FROM s)
SELECT file_name, line_no, station_id, element FROM t WHERE n >= 3 AND element IN ('SNOW', 'PRCP', 'TMIN', 'TMAX')
AND station_id IN (SELECT station_id FROM listed)
