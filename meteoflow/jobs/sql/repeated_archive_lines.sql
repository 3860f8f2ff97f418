SELECT file_name, line, count(*) AS occurrences, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM obs_lines GROUP BY file_name, line HAVING count(*) > 1
