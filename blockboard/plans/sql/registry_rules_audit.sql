WITH rules AS (
    SELECT builder_pubkey, bool_or(is_blacklisted) AS is_blacklisted, max(collateral_wei) AS collateral_wei
    FROM block_builders GROUP BY builder_pubkey
), rows AS (
    SELECT DISTINCT id, builder_pubkey, is_blacklisted, collateral_wei,
           value::HUGEINT - coalesce(collateral_wei, 0)::HUGEINT AS shortfall
    FROM payload_deliveries JOIN rules USING (builder_pubkey)
)
SELECT builder_pubkey, is_blacklisted, collateral_wei, count(*) AS blocks,
       count(*) FILTER (shortfall > 0) AS uncovered,
       coalesce(max(shortfall) FILTER (shortfall > 0), 0) AS largest_shortfall_wei
FROM rows GROUP BY ALL HAVING is_blacklisted OR uncovered > 0
