{features}
, p AS (SELECT f.*, row_number() OVER (ORDER BY ts, device_id, seq, reading_id) - 1 AS pos,
               count(*) OVER () AS n FROM f)
, b AS (SELECT *, CASE WHEN pos < n - 5 * (n // 6) THEN 0
                       ELSE 1 + (pos - (n - 5 * (n // 6))) // (n // 6) END AS block FROM p)
, folds AS (SELECT unnest(range(1, 6)) AS fold)
, st AS (
  SELECT folds.fold,
    avg(b.sensor_vibration) AS m_sensor_vibration, stddev_pop(b.sensor_vibration) AS s_sensor_vibration,
    avg(b.vib_roll_mean) AS m_vib_roll_mean, stddev_pop(b.vib_roll_mean) AS s_vib_roll_mean,
    avg(b.vib_roll_std) AS m_vib_roll_std, stddev_pop(b.vib_roll_std) AS s_vib_roll_std,
    avg(b.vib_diff_mean) AS m_vib_diff_mean, stddev_pop(b.vib_diff_mean) AS s_vib_diff_mean,
    avg(b.vib_roll_range) AS m_vib_roll_range, stddev_pop(b.vib_roll_range) AS s_vib_roll_range,
    avg(b.vib_rate) AS m_vib_rate, stddev_pop(b.vib_rate) AS s_vib_rate,
    avg(b.sensor_temperature) AS m_sensor_temperature, stddev_pop(b.sensor_temperature) AS s_sensor_temperature,
    avg(b.temp_roll_mean) AS m_temp_roll_mean, stddev_pop(b.temp_roll_mean) AS s_temp_roll_mean,
    avg(b.temp_roll_std) AS m_temp_roll_std, stddev_pop(b.temp_roll_std) AS s_temp_roll_std,
    avg(b.temp_diff_mean) AS m_temp_diff_mean, stddev_pop(b.temp_diff_mean) AS s_temp_diff_mean,
    avg(b.temp_roll_range) AS m_temp_roll_range, stddev_pop(b.temp_roll_range) AS s_temp_roll_range,
    avg(b.temp_rate) AS m_temp_rate, stddev_pop(b.temp_rate) AS s_temp_rate
  FROM folds JOIN b ON b.block < folds.fold
  GROUP BY folds.fold)
SELECT folds.fold::INTEGER AS fold, b.reading_id,
  CASE WHEN b.block = folds.fold THEN 'validate' ELSE 'train' END AS role,
  round((b.sensor_vibration - st.m_sensor_vibration) / CASE WHEN coalesce(st.s_sensor_vibration, 0) = 0 THEN 1.0 ELSE st.s_sensor_vibration END, 6) + 0.0 AS sensor_vibration,
  round((b.vib_roll_mean - st.m_vib_roll_mean) / CASE WHEN coalesce(st.s_vib_roll_mean, 0) = 0 THEN 1.0 ELSE st.s_vib_roll_mean END, 6) + 0.0 AS vib_roll_mean,
  round((b.vib_roll_std - st.m_vib_roll_std) / CASE WHEN coalesce(st.s_vib_roll_std, 0) = 0 THEN 1.0 ELSE st.s_vib_roll_std END, 6) + 0.0 AS vib_roll_std,
  round((b.vib_diff_mean - st.m_vib_diff_mean) / CASE WHEN coalesce(st.s_vib_diff_mean, 0) = 0 THEN 1.0 ELSE st.s_vib_diff_mean END, 6) + 0.0 AS vib_diff_mean,
  round((b.vib_roll_range - st.m_vib_roll_range) / CASE WHEN coalesce(st.s_vib_roll_range, 0) = 0 THEN 1.0 ELSE st.s_vib_roll_range END, 6) + 0.0 AS vib_roll_range,
  round((b.vib_rate - st.m_vib_rate) / CASE WHEN coalesce(st.s_vib_rate, 0) = 0 THEN 1.0 ELSE st.s_vib_rate END, 6) + 0.0 AS vib_rate,
  round((b.sensor_temperature - st.m_sensor_temperature) / CASE WHEN coalesce(st.s_sensor_temperature, 0) = 0 THEN 1.0 ELSE st.s_sensor_temperature END, 6) + 0.0 AS sensor_temperature,
  round((b.temp_roll_mean - st.m_temp_roll_mean) / CASE WHEN coalesce(st.s_temp_roll_mean, 0) = 0 THEN 1.0 ELSE st.s_temp_roll_mean END, 6) + 0.0 AS temp_roll_mean,
  round((b.temp_roll_std - st.m_temp_roll_std) / CASE WHEN coalesce(st.s_temp_roll_std, 0) = 0 THEN 1.0 ELSE st.s_temp_roll_std END, 6) + 0.0 AS temp_roll_std,
  round((b.temp_diff_mean - st.m_temp_diff_mean) / CASE WHEN coalesce(st.s_temp_diff_mean, 0) = 0 THEN 1.0 ELSE st.s_temp_diff_mean END, 6) + 0.0 AS temp_diff_mean,
  round((b.temp_roll_range - st.m_temp_roll_range) / CASE WHEN coalesce(st.s_temp_roll_range, 0) = 0 THEN 1.0 ELSE st.s_temp_roll_range END, 6) + 0.0 AS temp_roll_range,
  round((b.temp_rate - st.m_temp_rate) / CASE WHEN coalesce(st.s_temp_rate, 0) = 0 THEN 1.0 ELSE st.s_temp_rate END, 6) + 0.0 AS temp_rate
FROM folds JOIN b ON b.block <= folds.fold JOIN st ON st.fold = folds.fold
