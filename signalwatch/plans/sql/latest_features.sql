{features}
SELECT device_id, reading_id, ts,
  round(sensor_vibration, 6) + 0.0 AS sensor_vibration,
  round(vib_roll_mean, 6) + 0.0 AS vib_roll_mean,
  round(vib_roll_std, 6) + 0.0 AS vib_roll_std,
  round(vib_diff_mean, 6) + 0.0 AS vib_diff_mean,
  round(vib_roll_range, 6) + 0.0 AS vib_roll_range,
  round(vib_rate, 6) + 0.0 AS vib_rate,
  round(sensor_temperature, 6) + 0.0 AS sensor_temperature,
  round(temp_roll_mean, 6) + 0.0 AS temp_roll_mean,
  round(temp_roll_std, 6) + 0.0 AS temp_roll_std,
  round(temp_diff_mean, 6) + 0.0 AS temp_diff_mean,
  round(temp_roll_range, 6) + 0.0 AS temp_roll_range,
  round(temp_rate, 6) + 0.0 AS temp_rate
FROM f
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC, reading_id DESC) = 1
