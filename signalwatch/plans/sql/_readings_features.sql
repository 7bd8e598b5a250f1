-- Rolling features of one readings table (placeholder {table}): distinct
-- readings, NaN as NULL, frames of the row and the 9 rows before it.
WITH r AS (
  SELECT reading_id, device_id, ts, seq,
         CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS v,
         CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS t
  FROM {table}
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), f AS (
  SELECT reading_id, device_id, ts, seq,
    v AS sensor_vibration,
    avg(v) OVER w AS vib_roll_mean,
    coalesce(stddev_samp(v) OVER w, 0.0) AS vib_roll_std,
    v - avg(v) OVER w AS vib_diff_mean,
    max(v) OVER w - min(v) OVER w AS vib_roll_range,
    coalesce(v - lag(v) OVER o, 0.0) AS vib_rate,
    t AS sensor_temperature,
    avg(t) OVER w AS temp_roll_mean,
    coalesce(stddev_samp(t) OVER w, 0.0) AS temp_roll_std,
    t - avg(t) OVER w AS temp_diff_mean,
    max(t) OVER w - min(t) OVER w AS temp_roll_range,
    coalesce(t - lag(t) OVER o, 0.0) AS temp_rate
  FROM r
  WINDOW o AS (PARTITION BY device_id ORDER BY ts, seq, reading_id),
         w AS (PARTITION BY device_id ORDER BY ts, seq, reading_id
               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
