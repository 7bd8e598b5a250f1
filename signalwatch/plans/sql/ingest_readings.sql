SELECT reading_id, device_id, seq, ts,
  CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS sensor_vibration,
  CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS sensor_temperature,
  is_anomaly, ingest_ts
FROM readings
WHERE device_id IS NOT NULL AND seq IS NOT NULL AND ts IS NOT NULL
  AND (is_anomaly IS NULL OR is_anomaly IN (0, 1))
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
