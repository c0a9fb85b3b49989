WITH all_days AS (
    SELECT CAST(CAST(inserted_at - INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 32 HOUR AS as_of,
           builder_pubkey, inserted_at
    FROM payload_deliveries WHERE inserted_at IS NOT NULL
    UNION ALL
    SELECT inserted_at AS as_of, builder_pubkey, inserted_at
    FROM payload_deliveries
    WHERE inserted_at = CAST(CAST(inserted_at - INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR
)
SELECT as_of, builder_pubkey, CAST(count(*) AS BIGINT) AS n FROM all_days GROUP BY as_of, builder_pubkey
