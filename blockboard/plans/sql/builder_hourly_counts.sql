WITH hours AS (SELECT date_trunc('hour', inserted_at) AS hour_start, builder_pubkey FROM payload_deliveries WHERE inserted_at IS NOT NULL)
SELECT hour_start, builder_pubkey, CAST(count(*) AS BIGINT) AS n FROM hours GROUP BY hour_start, builder_pubkey
