SELECT * FROM staged_readings WHERE mflag IS NOT NULL
