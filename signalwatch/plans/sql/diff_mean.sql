{features}
SELECT reading_id, device_id,
  round(vib_diff_mean, 6) + 0.0 AS vib_diff_mean,
  round(temp_diff_mean, 6) + 0.0 AS temp_diff_mean
FROM f
