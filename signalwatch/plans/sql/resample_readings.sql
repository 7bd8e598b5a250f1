WITH d AS (
  SELECT device_id, date_trunc('minute', ts) AS minute, is_anomaly,
    CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS v,
    CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS t
  FROM readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts) = 1
), m AS (
  SELECT device_id, minute, count(*) AS n, max(is_anomaly) AS label, avg(v) AS v, avg(t) AS t
  FROM d GROUP BY ALL
), long AS (
  SELECT device_id, minute, 'v' AS channel, v AS x FROM m WHERE v IS NOT NULL
  UNION ALL SELECT device_id, minute, 't', t FROM m WHERE t IS NOT NULL
), steps AS (
  SELECT *, lead(minute) OVER w AS next_minute, lead(x) OVER w AS next_x
  FROM long WINDOW w AS (PARTITION BY device_id, channel ORDER BY minute)
), filled AS (
  SELECT device_id, channel, minute + to_minutes(i) AS minute,
    x + (next_x - x) * i / date_diff('minute', minute, next_minute) AS x
  FROM steps, range(1, 10) AS g(i)
  WHERE date_diff('minute', minute, next_minute) <= 10 AND i < date_diff('minute', minute, next_minute)
  UNION ALL SELECT device_id, channel, minute, x FROM long
), wide AS (
  SELECT device_id, minute, max(x) FILTER (channel = 'v') AS v, max(x) FILTER (channel = 't') AS t
  FROM filled GROUP BY ALL
)
SELECT device_id, minute, coalesce(m.n, 0)::BIGINT AS n_readings,
  round(wide.v, 6) + 0.0 AS sensor_vibration, round(wide.t, 6) + 0.0 AS sensor_temperature, m.label::INTEGER AS is_anomaly
FROM m FULL JOIN wide USING (device_id, minute)
