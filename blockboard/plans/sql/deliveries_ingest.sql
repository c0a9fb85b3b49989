WITH valid AS (SELECT * FROM payload_deliveries WHERE inserted_at IS NOT NULL AND (builder_pubkey IS NULL OR regexp_full_match(builder_pubkey, '0x[0-9a-f]{96}')))
SELECT DISTINCT * FROM valid
