WITH keyed AS (SELECT * FROM payload_deliveries WHERE builder_pubkey IS NOT NULL)
SELECT builder_pubkey, CAST(count(*) AS BIGINT) AS rows, min(inserted_at) AS first_seen,
       max(inserted_at) AS last_seen, CAST(count(DISTINCT CAST(inserted_at AS DATE)) AS BIGINT) AS active_days
FROM keyed GROUP BY builder_pubkey
