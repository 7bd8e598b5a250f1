{features}
SELECT reading_id, device_id,
  round(vib_roll_mean, 6) + 0.0 AS vib_roll_mean,
  round(temp_roll_mean, 6) + 0.0 AS temp_roll_mean
FROM f
