SELECT reading_id, device_id, seq, ts,
  CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS sensor_vibration,
  CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS sensor_temperature,
  is_anomaly::INTEGER AS is_anomaly
FROM readings
