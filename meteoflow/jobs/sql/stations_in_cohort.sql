SELECT * FROM station_meta WHERE state = 'CO' AND station_id IN
(SELECT regexp_replace(station_id, '^[\s\v]+|[\s\v]+$', '', 'g') FROM station_cohorts WHERE cohort = 'study')
