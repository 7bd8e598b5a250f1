WITH d AS (
  SELECT * FROM holdout_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
)
SELECT reading_id, device_id, seq, ts, sensor_vibration, sensor_temperature, is_anomaly, ingest_ts,
  (row_number() OVER (PARTITION BY device_id ORDER BY ingest_ts, reading_id) - 1)::BIGINT AS arrival_pos
FROM d
