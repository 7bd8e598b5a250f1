-- Both channels as rows of one table, each framed in order of arrival (a) and of time (b).
WITH d AS (
  SELECT * FROM holdout_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), c AS (
  SELECT reading_id, device_id, ts, seq, ingest_ts, 'vibration' AS channel, 'vib' AS p, CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS x FROM d
  UNION ALL
  SELECT reading_id, device_id, ts, seq, ingest_ts, 'temperature', 'temp', CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END FROM d
), f AS (
  SELECT channel, p, x,
    avg(x) OVER a AS a_mean, coalesce(stddev_samp(x) OVER a, 0) AS a_std, max(x) OVER a - min(x) OVER a AS a_range, coalesce(x - lag(x) OVER ao, 0) AS a_rate,
    avg(x) OVER b AS b_mean, coalesce(stddev_samp(x) OVER b, 0) AS b_std, max(x) OVER b - min(x) OVER b AS b_range, coalesce(x - lag(x) OVER bo, 0) AS b_rate
  FROM c
  WINDOW ao AS (PARTITION BY device_id, channel ORDER BY ingest_ts, reading_id),
         a AS (PARTITION BY device_id, channel ORDER BY ingest_ts, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         bo AS (PARTITION BY device_id, channel ORDER BY ts, seq, reading_id),
         b AS (PARTITION BY device_id, channel ORDER BY ts, seq, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), pairs AS (
  SELECT 'sensor_' || channel AS feature, x AS live, x AS again FROM f
  UNION ALL SELECT p || '_roll_mean', a_mean, b_mean FROM f
  UNION ALL SELECT p || '_roll_std', a_std, b_std FROM f
  UNION ALL SELECT p || '_diff_mean', x - a_mean, x - b_mean FROM f
  UNION ALL SELECT p || '_roll_range', a_range, b_range FROM f
  UNION ALL SELECT p || '_rate', a_rate, b_rate FROM f
), apart AS (
  SELECT feature, (live IS NULL) <> (again IS NULL) AS one_null,
    CASE WHEN abs(live - again) <= 0.000001 THEN 0 ELSE abs(live - again) END AS diff
  FROM pairs
)
SELECT feature, count(*) AS n_readings, count(*) FILTER (one_null OR diff > 0) AS n_changed,
  round(avg(diff), 6) + 0.0 AS mean_abs_diff, round(max(diff), 6) + 0.0 AS max_abs_diff
FROM apart GROUP BY feature
