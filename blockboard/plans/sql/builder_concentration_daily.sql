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
per_key AS (
    SELECT as_of, builder_pubkey, count(*) AS n,
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, builder_pubkey) AS rk
    FROM day_rows WHERE builder_pubkey IS NOT NULL GROUP BY as_of, builder_pubkey
),
keyed AS (
    SELECT as_of, sum(n) AS keyed, count(*) AS keys, max(n) AS top1,
           sum(CASE WHEN rk <= 5 THEN n ELSE 0 END) AS top5, sum(CAST(n AS DOUBLE) * n) AS squares
    FROM per_key GROUP BY as_of
),
totals AS (SELECT as_of, count(*) AS total FROM day_rows GROUP BY as_of)
SELECT k.as_of, CAST(t.total AS BIGINT) AS total, CAST(k.keyed AS BIGINT) AS keyed, CAST(k.keys AS BIGINT) AS keys,
       100.0 * k.top1 / k.keyed AS top1_pct, 100.0 * k.top5 / k.keyed AS top5_pct,
       10000.0 * k.squares / (CAST(k.keyed AS DOUBLE) * k.keyed) AS hhi
FROM keyed k JOIN totals t ON t.as_of = k.as_of
