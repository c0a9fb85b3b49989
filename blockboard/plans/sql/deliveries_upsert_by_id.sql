WITH stored AS (SELECT * FROM payload_deliveries)
SELECT DISTINCT id, inserted_at, builder_pubkey, block_hash, value FROM stored
