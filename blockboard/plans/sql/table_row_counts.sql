SELECT 'payload_deliveries' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payload_deliveries
UNION ALL SELECT 'block_builders', count(*) FROM block_builders
UNION ALL SELECT 'builder_aliases', count(*) FROM builder_aliases
UNION ALL SELECT 'block_profitability', count(*) FROM block_profitability
