SELECT station_id, reason FROM (
  SELECT station_id, 'id_length' AS reason FROM station_meta WHERE length(station_id) > 11
  UNION ALL SELECT station_id, 'state_length' FROM station_meta WHERE length(state) > 2
  UNION ALL SELECT station_id, 'name_length' FROM station_meta WHERE length(name) > 30
  UNION ALL SELECT station_id, 'flag_length' FROM station_meta WHERE length(gsn_flag) > 3 OR length(hcn_crn_flag) > 3
  UNION ALL SELECT station_id, 'wmo_length' FROM station_meta WHERE length(wmo_id) > 5
  UNION ALL SELECT station_id, 'latitude_range' FROM station_meta WHERE latitude < -90 OR latitude > 90
  UNION ALL SELECT station_id, 'longitude_range' FROM station_meta WHERE longitude < -180 OR longitude > 180
  UNION ALL SELECT station_id, 'repeated_id' FROM station_meta WHERE station_id IN
    (SELECT station_id FROM station_meta WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1))
