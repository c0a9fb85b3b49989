WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of),
w AS (
    SELECT p.* FROM payload_deliveries p, span s
    WHERE p.inserted_at BETWEEN s.as_of - INTERVAL 1 DAY AND s.as_of
),
subs AS (
    SELECT builder_pubkey, count(builder_pubkey) AS blocks FROM w GROUP BY builder_pubkey
),
total AS (SELECT count(*) AS cnt FROM w)
SELECT builder_pubkey, CAST(blocks AS BIGINT) AS blocks,
       CAST((2000 * blocks + cnt) // (2 * cnt) AS INTEGER) AS tenths,
       CAST((2000 * blocks + cnt) // (2 * cnt) // 10 AS VARCHAR) || '.'
           || CAST((2000 * blocks + cnt) // (2 * cnt) % 10 AS VARCHAR) || '%' AS share
FROM subs, total WHERE builder_pubkey IS NOT NULL
