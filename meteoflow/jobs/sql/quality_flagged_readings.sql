SELECT * FROM staged_readings WHERE qflag IS NOT NULL
