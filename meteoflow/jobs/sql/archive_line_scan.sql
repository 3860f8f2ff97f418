SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') = '') AS blank_lines,
  min(line_no) AS first_line_no, max(line_no) AS last_line_no, min(landed_at) AS landed_at FROM obs_lines GROUP BY file_name
