WITH r AS (SELECT DISTINCT reading_id, device_id, is_anomaly FROM readings)
SELECT device_id,
  count(is_anomaly)::BIGINT AS n_labelled,
  count(*) FILTER (WHERE is_anomaly IS NULL)::BIGINT AS n_unlabelled,
  count(*) FILTER (WHERE is_anomaly = 1)::BIGINT AS n_anomalies,
  round(CASE WHEN count(is_anomaly) = 0 THEN NULL
        ELSE (count(*) FILTER (WHERE is_anomaly = 1))::DOUBLE / count(is_anomaly) END, 6) + 0.0 AS anomaly_rate
FROM r GROUP BY device_id
