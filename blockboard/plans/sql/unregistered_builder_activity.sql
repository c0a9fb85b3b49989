WITH registry AS (SELECT DISTINCT builder_pubkey FROM block_builders)
SELECT p.builder_pubkey, CAST(count(*) AS BIGINT) AS rows,
       min(p.inserted_at) AS first_seen, max(p.inserted_at) AS last_seen
FROM payload_deliveries p
WHERE p.builder_pubkey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registry r WHERE r.builder_pubkey = p.builder_pubkey)
GROUP BY p.builder_pubkey
