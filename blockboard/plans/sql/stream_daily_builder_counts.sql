WITH all_days AS (
    SELECT CAST(CAST(inserted_at - INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 32 HOUR AS as_of,
           builder_pubkey, inserted_at
    FROM payload_deliveries WHERE inserted_at IS NOT NULL
    UNION ALL
    SELECT inserted_at AS as_of, builder_pubkey, inserted_at
    FROM payload_deliveries
    WHERE inserted_at = CAST(CAST(inserted_at - INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR
),
closed AS (
    -- Days the watermark (10 minutes behind the newest stamp) has passed.
    SELECT DISTINCT as_of FROM all_days
    WHERE as_of < (SELECT max(inserted_at) FROM payload_deliveries) - INTERVAL 10 MINUTE
),
day_rows AS (SELECT a.as_of, a.builder_pubkey FROM all_days a JOIN closed c ON c.as_of = a.as_of)
SELECT as_of, builder_pubkey, CAST(count(*) AS BIGINT) AS n FROM day_rows GROUP BY as_of, builder_pubkey
