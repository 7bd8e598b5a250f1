{features}
SELECT reading_id, device_id,
  round(vib_roll_std, 6) + 0.0 AS vib_roll_std,
  round(temp_roll_std, 6) + 0.0 AS temp_roll_std
FROM f
