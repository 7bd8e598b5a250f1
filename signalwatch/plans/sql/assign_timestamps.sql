SELECT reading_id, device_id,
  (row_number() OVER (PARTITION BY device_id ORDER BY ts, seq, reading_id) - 1)::BIGINT AS pos,
  (TIMESTAMP '2026-06-01 00:00:00'
    + to_minutes((row_number() OVER (PARTITION BY device_id ORDER BY ts, seq, reading_id) - 1)::BIGINT)) AS stamped_ts
FROM baseline_readings
