SELECT * FROM station_meta WHERE state IS NOT NULL AND state NOT IN ('CO','NY','TX','CA','WA','MT','WY','NM','UT','KS','NE','AZ','OR','ID','MN','IA','MO','OK','PA','OH','MI','WI','IL','NC')
