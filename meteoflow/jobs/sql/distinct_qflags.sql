SELECT qflag, count(*) AS n FROM staged_readings WHERE qflag IS NOT NULL GROUP BY qflag
