{features}
SELECT reading_id, device_id,
  round(vib_roll_range, 6) + 0.0 AS vib_roll_range,
  round(temp_roll_range, 6) + 0.0 AS temp_roll_range
FROM f
