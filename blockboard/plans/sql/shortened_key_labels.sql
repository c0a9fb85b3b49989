WITH keys AS (
    SELECT builder_pubkey FROM payload_deliveries
    UNION
    SELECT builder_pubkey FROM block_builders
)
SELECT builder_pubkey, left(builder_pubkey, 8) || '..' || right(builder_pubkey, 6) AS short_key
FROM keys WHERE builder_pubkey IS NOT NULL
