WITH r AS (
  SELECT reading_id, device_id,
    (row_number() OVER (PARTITION BY device_id ORDER BY ts, seq, reading_id) - 1)::BIGINT AS pos,
    CASE WHEN isnan(sensor_vibration) THEN NULL ELSE sensor_vibration END AS v,
    CASE WHEN isnan(sensor_temperature) THEN NULL ELSE sensor_temperature END AS t
  FROM baseline_readings
), n AS (SELECT device_id, count(*) AS n FROM r GROUP BY device_id),
s AS (
  SELECT p.device_id, greatest(0, p.center - p.length // 2) AS st, least(n.n, p.center + p.length // 2) AS en
  FROM ramp_plan p JOIN n USING (device_id)
), e AS (
  SELECT device_id, st, en - st AS span, unnest(range(st, en)) AS pos FROM s WHERE en - st > 0
), a AS (
  SELECT device_id, pos,
    sum(CASE WHEN span = 1 THEN 0.0 ELSE (pos - st)::DOUBLE / (span - 1) END * 4.5) AS dv,
    sum(CASE WHEN span = 1 THEN 0.0 ELSE (pos - st)::DOUBLE / (span - 1) END * 18.0) AS dt,
    max(CASE WHEN pos >= st + floor(span * 0.75) THEN 1 ELSE 0 END) AS lab
  FROM e GROUP BY device_id, pos
)
SELECT r.reading_id, r.device_id, r.pos,
  round(r.v + coalesce(a.dv, 0.0), 6) + 0.0 AS sensor_vibration,
  round(r.t + coalesce(a.dt, 0.0), 6) + 0.0 AS sensor_temperature,
  coalesce(a.lab, 0)::INTEGER AS is_anomaly
FROM r LEFT JOIN a USING (device_id, pos)
