SELECT station_id, count(*) AS readings, count(mflag) AS mflagged, count(qflag) AS qflagged,
CAST(count(qflag) AS DOUBLE) / count(*) AS q_rate FROM staged_readings GROUP BY station_id
