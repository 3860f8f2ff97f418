WITH m AS (SELECT code, arg_min_null(description, id) AS description FROM code_lists WHERE kind = 'qflag' GROUP BY code)
SELECT r.ingest_seq, r.station_id, r.obs_date, r.element, r.value, r.qflag, m.description
FROM staged_readings r LEFT JOIN m ON m.code = r.qflag WHERE r.qflag IS NOT NULL
