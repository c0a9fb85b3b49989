WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of),
ticks AS (
    SELECT unnest(generate_series(CAST(first_date AS TIMESTAMP) + INTERVAL 8 HOUR, as_of, INTERVAL 1 DAY)) AS as_of FROM span
),
day_rows AS (
    -- Day T holds the rows with T - 1 day <= inserted_at <= T.
    SELECT t.as_of, p.builder_pubkey
    FROM payload_deliveries p JOIN ticks t
      ON p.inserted_at BETWEEN t.as_of - INTERVAL 1 DAY AND t.as_of
),
registry AS (SELECT DISTINCT builder_pubkey FROM block_builders)
SELECT t.as_of,
       CAST(count(d.as_of) AS BIGINT) AS total,
       CAST(count(r.builder_pubkey) AS BIGINT) AS registered,
       CAST(count(d.builder_pubkey) - count(r.builder_pubkey) AS BIGINT) AS unregistered,
       CAST(count(d.as_of) - count(d.builder_pubkey) AS BIGINT) AS null_key
FROM ticks t
LEFT JOIN day_rows d ON d.as_of = t.as_of
LEFT JOIN registry r ON r.builder_pubkey = d.builder_pubkey
GROUP BY t.as_of
