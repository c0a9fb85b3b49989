WITH registry AS (SELECT DISTINCT builder_pubkey FROM block_builders)
SELECT 'repeated_row' AS kind, CAST(count(*) - count(DISTINCT id) AS BIGINT) AS n FROM payload_deliveries
UNION ALL SELECT 'null_builder_pubkey', count(*) FROM payload_deliveries WHERE builder_pubkey IS NULL
UNION ALL SELECT 'bad_builder_pubkey', count(*) FROM payload_deliveries
          WHERE builder_pubkey IS NOT NULL AND NOT regexp_full_match(builder_pubkey, '0x[0-9a-f]{96}')
UNION ALL SELECT 'null_inserted_at', count(*) FROM payload_deliveries WHERE inserted_at IS NULL
UNION ALL SELECT 'null_value', count(*) FROM payload_deliveries WHERE value IS NULL
UNION ALL SELECT 'unregistered_builder', count(*) FROM payload_deliveries p
          WHERE builder_pubkey IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM registry r WHERE r.builder_pubkey = p.builder_pubkey)
