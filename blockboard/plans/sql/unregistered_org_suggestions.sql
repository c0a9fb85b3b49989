WITH latest AS (
    SELECT * FROM block_builders
    QUALIFY row_number() OVER (PARTITION BY builder_pubkey
                               ORDER BY updated_at DESC NULLS LAST, description ASC NULLS LAST) = 1
), known AS (
    SELECT builder_pubkey, coalesce(v, nullif(description, ''), left(builder_pubkey, 8) || '..' || right(builder_pubkey, 6)) AS org
    FROM latest LEFT JOIN builder_aliases ON k = description
), rows AS (
    SELECT DISTINCT id, builder_pubkey, extra_data, org
    FROM payload_deliveries LEFT JOIN known USING (builder_pubkey) WHERE builder_pubkey IS NOT NULL
), owners AS (
    SELECT extra_data, org AS owner FROM rows WHERE org IS NOT NULL AND extra_data <> '' GROUP BY extra_data, org
    QUALIFY row_number() OVER (PARTITION BY extra_data ORDER BY count(*) DESC, org) = 1
), sums AS (
    SELECT builder_pubkey, owner, count(*) AS n
    FROM rows LEFT JOIN owners USING (extra_data) WHERE org IS NULL GROUP BY builder_pubkey, owner
)
SELECT builder_pubkey, sum(n) OVER (PARTITION BY builder_pubkey) AS blocks, owner AS org,
       CASE WHEN owner IS NULL THEN 0 ELSE n END AS matching
FROM sums QUALIFY row_number() OVER (PARTITION BY builder_pubkey ORDER BY owner IS NULL, n DESC, owner) = 1
