WITH r AS (SELECT DISTINCT reading_id, device_id, is_anomaly FROM readings WHERE is_anomaly IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_anomaly = 1) AS p FROM r)
SELECT reading_id, device_id, is_anomaly::INTEGER AS is_anomaly,
  round(CASE WHEN is_anomaly = 1 THEN (c.n - c.p)::DOUBLE / greatest(c.p, 1) ELSE 1.0 END, 6) + 0.0 AS weight
FROM r, c
