SELECT mflag, count(*) AS n FROM staged_readings WHERE mflag IS NOT NULL GROUP BY mflag
