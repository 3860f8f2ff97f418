WITH expected AS (
  SELECT 'element' AS kind, unnest(l) AS code, CAST(generate_subscripts(l, 1) AS INTEGER) AS expected_id FROM (SELECT ['PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN'] AS l)
  UNION ALL SELECT 'mflag' AS kind, unnest(l) AS code, CAST(generate_subscripts(l, 1) AS INTEGER) AS expected_id FROM (SELECT ['B', 'D', 'H', 'K', 'L', 'O', 'P', 'T', 'W'] AS l)
  UNION ALL SELECT 'qflag' AS kind, unnest(l) AS code, CAST(generate_subscripts(l, 1) AS INTEGER) AS expected_id FROM (SELECT ['D', 'G', 'I', 'K', 'L', 'M', 'N', 'O', 'R', 'S', 'T', 'W', 'X', 'Z'] AS l)
  UNION ALL SELECT 'sflag' AS kind, unnest(l) AS code, CAST(generate_subscripts(l, 1) AS INTEGER) AS expected_id FROM (SELECT ['0', '6', '7', 'A', 'a', 'B', 'b', 'C', 'D', 'E', 'F', 'G', 'H', 'I', 'K', 'M', 'm', 'N', 'Q', 'R', 'r', 'S', 's', 'T', 'U', 'u', 'W', 'X', 'Z', 'z'] AS l)),
actual AS (SELECT kind, code, min(id) AS actual_id FROM code_lists GROUP BY kind, code)
SELECT coalesce(e.kind, a.kind) AS kind, coalesce(e.code, a.code) AS code, e.expected_id, a.actual_id,
  CASE WHEN e.expected_id IS NULL THEN 'unexpected' WHEN a.actual_id IS NULL THEN 'missing'
       WHEN e.expected_id = a.actual_id THEN 'ok' ELSE 'wrong_id' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.kind = a.kind AND e.code = a.code
