SELECT prefix FROM (SELECT unnest(['2020', '202', '1999', '18']) AS prefix) p WHERE NOT EXISTS
(SELECT 1 FROM obs_lines WHERE ends_with(file_name, '.gz') AND starts_with(file_name, p.prefix))
