SELECT run_id, min(device_id) AS device_id,
  count(latency_ms)::BIGINT AS n,
  round(avg(latency_ms), 6) + 0.0 AS mean_ms,
  round(quantile_cont(latency_ms, 0.5), 6) + 0.0 AS median_ms,
  round(quantile_cont(latency_ms, 0.95), 6) + 0.0 AS p95_ms,
  round(quantile_cont(latency_ms, 0.99), 6) + 0.0 AS p99_ms,
  round(CASE WHEN avg(latency_ms) = 0 THEN NULL ELSE 1000.0 / avg(latency_ms) END, 6) + 0.0 AS rows_per_s
FROM latency_log GROUP BY run_id
