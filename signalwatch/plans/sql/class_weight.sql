WITH r AS (SELECT DISTINCT reading_id, is_anomaly FROM readings WHERE is_anomaly IS NOT NULL),
c AS (SELECT count(*)::BIGINT AS n, (count(*) FILTER (WHERE is_anomaly = 1))::BIGINT AS n_positive FROM r)
SELECT n, n_positive,
  round((n - n_positive)::DOUBLE / greatest(n_positive, 1), 6) + 0.0 AS positive_weight,
  1.0::DOUBLE AS negative_weight
FROM c
