SELECT request_id, station_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.temperatureMax') = 'ARRAY' AND json_type(payload, '$.temperatureMax[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(payload, '$.temperatureMax[0]') AS DOUBLE) END AS temp_f FROM forecast_payloads
