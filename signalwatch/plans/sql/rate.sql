{features}
SELECT reading_id, device_id,
  round(vib_rate, 6) + 0.0 AS vib_rate,
  round(temp_rate, 6) + 0.0 AS temp_rate
FROM f
