WITH h AS (
  SELECT device_id, hour(ts) AS hour,
    CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS v,
    CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS t
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), medians AS (
  SELECT device_id, hour, median(v) AS mv, median(t) AS mt, count(v) AS nv, count(t) AS nt FROM h GROUP BY ALL
), norms AS (
  SELECT device_id, hour, mv, mt, nv, nt, median(abs(v - mv)) AS sv, median(abs(t - mt)) AS st
  FROM h JOIN medians USING (device_id, hour) GROUP BY ALL
), l AS (
  SELECT reading_id, device_id, ts, hour(ts) AS hour,
    CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS v,
    CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS t
  FROM holdout_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), scored AS (
  SELECT reading_id, device_id, ts,
    CASE WHEN nv >= 10 AND sv <> 0 THEN round((v - mv) / sv, 6) + 0.0 END AS vib_deviation,
    CASE WHEN nt >= 10 AND st <> 0 THEN round((t - mt) / st, 6) + 0.0 END AS temp_deviation
  FROM l JOIN norms USING (device_id, hour)
)
SELECT * FROM scored WHERE abs(vib_deviation) >= 9 OR abs(temp_deviation) >= 9
