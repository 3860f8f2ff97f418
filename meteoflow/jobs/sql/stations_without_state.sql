SELECT * FROM station_meta WHERE state IS NULL OR state = ''
