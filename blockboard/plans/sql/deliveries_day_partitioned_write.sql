WITH stored AS (SELECT * FROM payload_deliveries)
SELECT CAST(inserted_at AS DATE) AS day, id, inserted_at, builder_pubkey, block_hash, value FROM stored
