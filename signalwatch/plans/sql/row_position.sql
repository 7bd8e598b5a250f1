WITH r AS (
  SELECT DISTINCT reading_id, device_id, seq, ts FROM readings
)
SELECT reading_id, device_id, ts,
  (row_number() OVER (PARTITION BY device_id ORDER BY ts, seq, reading_id) - 1)::BIGINT AS pos,
  (row_number() OVER (ORDER BY ts, device_id, seq, reading_id) - 1)::BIGINT AS global_pos
FROM r
