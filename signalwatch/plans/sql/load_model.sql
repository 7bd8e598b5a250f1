WITH m AS (
  SELECT manifest_id, model_name, coalesce("window", 10)::INTEGER AS "window",
    round(CASE WHEN threshold IS NULL OR isnan(threshold) THEN 0.5 ELSE threshold END, 6) + 0.0 AS threshold,
    selected_features AS names,
    coalesce(len(selected_features) > 0 AND len(list_filter(selected_features, lambda x: x IS NULL OR NOT list_contains(
      ['sensor_vibration', 'vib_roll_mean', 'vib_roll_std', 'vib_diff_mean', 'vib_roll_range', 'vib_rate',
       'sensor_temperature', 'temp_roll_mean', 'temp_roll_std', 'temp_diff_mean', 'temp_roll_range', 'temp_rate'], x))) = 0,
      false) AS valid
  FROM model_manifests
)
SELECT manifest_id, model_name, "window", threshold,
  CASE WHEN valid THEN list_transform(names, lambda x: (list_position(
      ['sensor_vibration', 'vib_roll_mean', 'vib_roll_std', 'vib_diff_mean', 'vib_roll_range', 'vib_rate',
       'sensor_temperature', 'temp_roll_mean', 'temp_roll_std', 'temp_diff_mean', 'temp_roll_range', 'temp_rate'], x) - 1)::INTEGER)
  END AS feature_index,
  valid
FROM m
