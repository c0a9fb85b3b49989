WITH span AS (SELECT DATE '2026-05-01' AS first_date, TIMESTAMP '2026-06-30 08:00:00' AS as_of)
SELECT CAST(s.as_of AS DATE) AS snapshot_date, b.builder_pubkey, b.description, b.is_high_prio,
       b.is_blacklisted, b.collateral_wei, b.created_at, b.updated_at
FROM block_builders b, span s
