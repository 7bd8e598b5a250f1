WITH d AS (
  SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), o AS (
  SELECT *, min((ingest_ts, reading_id)) OVER (PARTITION BY device_id ORDER BY ts, seq, reading_id
                ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
  FROM d
), per AS (
  SELECT device_id,
    count(*)::BIGINT AS n_readings,
    (count(*) FILTER (WHERE sensor_vibration IS NULL OR isnan(sensor_vibration)))::BIGINT AS n_vib_missing,
    (count(*) FILTER (WHERE sensor_temperature IS NULL OR isnan(sensor_temperature)))::BIGINT AS n_temp_missing,
    (count(*) FILTER (WHERE is_anomaly IS NULL))::BIGINT AS n_label_missing,
    (count(*) FILTER (WHERE later_min < (ingest_ts, reading_id)))::BIGINT AS n_out_of_order,
    min(ts) AS first_ts, max(ts) AS last_ts,
    round(max(epoch_us(ingest_ts) - epoch_us(ts))::DOUBLE / 1000000.0, 6) + 0.0 AS max_delay_s
  FROM o GROUP BY device_id
), rows AS (SELECT device_id, count(*)::BIGINT AS n_rows FROM readings GROUP BY device_id)
SELECT device_id, n_rows, n_readings, n_rows - n_readings AS n_repeated, n_vib_missing, n_temp_missing,
  n_label_missing, n_out_of_order, first_ts, last_ts, max_delay_s
FROM rows JOIN per USING (device_id)
