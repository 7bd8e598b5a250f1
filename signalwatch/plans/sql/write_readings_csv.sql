SELECT device_id, seq, ts AS "timestamp", sensor_vibration, sensor_temperature, is_anomaly::INTEGER AS is_anomaly
FROM readings
