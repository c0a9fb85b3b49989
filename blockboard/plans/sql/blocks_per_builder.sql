WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of),
w AS (
    SELECT p.* FROM payload_deliveries p, span s
    WHERE p.inserted_at BETWEEN s.as_of - INTERVAL 1 DAY AND s.as_of
)
SELECT builder_pubkey, CAST(count(builder_pubkey) AS BIGINT) AS blocks FROM w GROUP BY builder_pubkey
