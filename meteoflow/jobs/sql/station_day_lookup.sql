SELECT r.ingest_seq, r.station_id, r.obs_date, r.element, r.value, r.mflag, r.qflag, r.sflag, r.obs_minute,
s.name, s.state, s.latitude, s.longitude
FROM staged_readings r JOIN station_meta s ON s.station_id = r.station_id
WHERE r.station_id = 'USW80000001' AND r.obs_date = DATE '2025-01-24'
