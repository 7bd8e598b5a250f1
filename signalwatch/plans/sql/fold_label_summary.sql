WITH r AS (SELECT DISTINCT reading_id, device_id, seq, ts, is_anomaly FROM readings),
p AS (SELECT *, (row_number() OVER (ORDER BY ts, device_id, seq, reading_id) - 1) AS pos,
             count(*) OVER () AS n FROM r),
b AS (SELECT *, CASE WHEN pos < n - 5 * (n // 6) THEN 0 ELSE 1 + (pos - (n - 5 * (n // 6))) // (n // 6) END AS block FROM p),
folds AS (SELECT unnest(range(1, 6)) AS fold)
SELECT fold::INTEGER AS fold,
  (count(*) FILTER (WHERE block < fold))::BIGINT AS n_train,
  (count(*) FILTER (WHERE block < fold AND is_anomaly = 1))::BIGINT AS n_train_positive,
  (count(*) FILTER (WHERE block = fold))::BIGINT AS n_validate,
  (count(*) FILTER (WHERE block = fold AND is_anomaly = 1))::BIGINT AS n_validate_positive,
  round(((count(*) FILTER (WHERE block < fold AND is_anomaly IS NOT NULL))
        - (count(*) FILTER (WHERE block < fold AND is_anomaly = 1)))::DOUBLE
        / greatest(count(*) FILTER (WHERE block < fold AND is_anomaly = 1), 1), 6) + 0.0 AS positive_weight
FROM folds, b GROUP BY fold
