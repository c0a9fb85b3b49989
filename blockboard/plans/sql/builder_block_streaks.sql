WITH RECURSIVE blocks AS (
    SELECT * FROM payload_deliveries QUALIFY row_number() OVER (PARTITION BY block_hash ORDER BY id) = 1
), links AS (
    SELECT b.block_hash AS later, a.block_hash AS earlier, a.slot, a.value
    FROM blocks b JOIN blocks a ON b.parent_hash = a.block_hash AND b.builder_pubkey = a.builder_pubkey AND a.slot < b.slot
), walk AS (
    SELECT block_hash AS last, block_hash AS reached, builder_pubkey, slot AS last_slot, slot, 1 AS n,
           value IS NOT NULL AS valued, coalesce(value, 0)::HUGEINT AS total
    FROM blocks WHERE block_hash IN (SELECT later FROM links) AND block_hash NOT IN (SELECT earlier FROM links)
    UNION ALL
    SELECT last, earlier, builder_pubkey, last_slot, links.slot, n + 1,
           valued OR value IS NOT NULL, total + coalesce(value, 0)::HUGEINT
    FROM walk JOIN links ON later = reached
)
SELECT last AS last_block_hash, reached AS first_block_hash, builder_pubkey, n AS blocks, slot AS first_slot, last_slot,
       CASE WHEN valued THEN total END AS value_wei
FROM walk WHERE reached NOT IN (SELECT later FROM links)
