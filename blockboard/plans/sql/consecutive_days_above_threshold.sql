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
hot AS (
    SELECT as_of, builder_pubkey FROM day_rows WHERE builder_pubkey IS NOT NULL
    GROUP BY as_of, builder_pubkey HAVING count(*) > 10
),
islands AS (
    SELECT builder_pubkey, as_of,
           as_of - to_days(CAST(row_number() OVER (PARTITION BY builder_pubkey ORDER BY as_of) AS INTEGER)) AS island
    FROM hot
),
runs AS (
    SELECT builder_pubkey, count(*) AS run_days, min(as_of) AS first_as_of, max(as_of) AS last_as_of
    FROM islands GROUP BY builder_pubkey, island
)
SELECT builder_pubkey, CAST(run_days AS INTEGER) AS run_days, first_as_of, last_as_of
FROM (SELECT *, row_number() OVER (PARTITION BY builder_pubkey ORDER BY run_days DESC, first_as_of) AS rn FROM runs)
WHERE rn = 1
