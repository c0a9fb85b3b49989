WITH bad AS (
    SELECT 'payload_deliveries' AS table_name, builder_pubkey, count(*) AS n_rows
    FROM payload_deliveries
    WHERE builder_pubkey IS NOT NULL AND NOT regexp_full_match(builder_pubkey, '0x[0-9a-f]{96}')
    GROUP BY builder_pubkey
    UNION ALL
    SELECT 'block_builders', builder_pubkey, count(*)
    FROM block_builders
    WHERE builder_pubkey IS NOT NULL AND NOT regexp_full_match(builder_pubkey, '0x[0-9a-f]{96}')
    GROUP BY builder_pubkey
),
repaired AS (
    SELECT table_name, builder_pubkey, n_rows,
           CASE WHEN regexp_full_match(lower(regexp_replace(builder_pubkey, '^\s+|\s+$', '', 'g')), '0x[0-9a-f]{96}') THEN lower(regexp_replace(builder_pubkey, '^\s+|\s+$', '', 'g')) END AS repaired
    FROM bad
)
SELECT table_name, builder_pubkey, CAST(n_rows AS BIGINT) AS n_rows, repaired,
       repaired IS NOT NULL
       AND EXISTS (SELECT 1 FROM block_builders b WHERE b.builder_pubkey = r.repaired) AS repaired_registered
FROM repaired r
