WITH r AS (SELECT DISTINCT reading_id, device_id, seq, ts FROM readings),
p AS (SELECT reading_id, (row_number() OVER (ORDER BY ts, device_id, seq, reading_id) - 1)::BIGINT AS pos,
             count(*) OVER () AS n FROM r)
SELECT reading_id, pos, pos >= floor(0.8 * n) AS is_validation FROM p
