WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of),
ticks AS (
    SELECT unnest(generate_series(CAST(first_date AS TIMESTAMP) + INTERVAL 8 HOUR - INTERVAL 1 DAY, as_of, INTERVAL 1 DAY)) AS as_of FROM span
),
day_rows AS (
    -- Day T holds the rows with T - 1 day <= inserted_at <= T.
    SELECT t.as_of, p.builder_pubkey
    FROM payload_deliveries p JOIN ticks t
      ON p.inserted_at BETWEEN t.as_of - INTERVAL 1 DAY AND t.as_of
),
ranks AS (
    SELECT as_of, builder_pubkey, count(*) AS blocks,
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, builder_pubkey ASC) AS rank
    FROM day_rows WHERE builder_pubkey IS NOT NULL GROUP BY as_of, builder_pubkey
)
SELECT c.as_of, c.builder_pubkey, CAST(c.blocks AS BIGINT) AS blocks, CAST(c.rank AS INTEGER) AS rank,
       CAST(p.rank AS INTEGER) AS prev_rank
FROM ranks c LEFT JOIN ranks p ON p.builder_pubkey = c.builder_pubkey AND p.as_of = c.as_of - INTERVAL 1 DAY,
     span s
WHERE c.as_of BETWEEN CAST(s.first_date AS TIMESTAMP) + INTERVAL 8 HOUR AND s.as_of
