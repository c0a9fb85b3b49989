WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of),
considered AS (
    SELECT id, max(inserted_at) AS inserted_at
    FROM payload_deliveries p, span s
    WHERE p.inserted_at >= CAST(s.first_date AS TIMESTAMP)
      AND p.inserted_at < CAST(CAST(s.as_of AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY
    GROUP BY id
),
scanned AS (
    SELECT id, inserted_at,
           max(inserted_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM considered
)
SELECT id, inserted_at, max_before, CAST(epoch_us(max_before) - epoch_us(inserted_at) AS BIGINT) AS lag_us
FROM scanned WHERE inserted_at < max_before - INTERVAL 10 MINUTE
