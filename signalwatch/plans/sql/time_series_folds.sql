WITH r AS (SELECT DISTINCT reading_id, device_id, seq, ts FROM readings),
p AS (SELECT reading_id, (row_number() OVER (ORDER BY ts, device_id, seq, reading_id) - 1)::BIGINT AS pos,
             count(*) OVER () AS n FROM r),
q AS (SELECT reading_id, pos, n // 6 AS m, n - 5 * (n // 6) AS rr FROM p)
SELECT reading_id, pos,
  (CASE WHEN pos < rr THEN 0 ELSE 1 + (pos - rr) // m END)::INTEGER AS block
FROM q
