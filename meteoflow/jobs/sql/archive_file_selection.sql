SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS pos FROM
(SELECT DISTINCT file_name FROM obs_lines WHERE ends_with(file_name, '.gz')
  AND len(list_filter(['2020', '202', '1999', '18'], lambda p: starts_with(file_name, p))) > 0)
