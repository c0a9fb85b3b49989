WITH signed AS (
    SELECT slot, proposer_pubkey, count(DISTINCT block_hash) AS n FROM payload_deliveries GROUP BY ALL
), signers AS (
    SELECT slot, count(*) FILTER (n > 1 AND proposer_pubkey IS NOT NULL) AS double_signers FROM signed GROUP BY slot
), slots AS (
    SELECT slot, count(DISTINCT block_hash) AS blocks, count(DISTINCT builder_pubkey) AS builders,
           count(DISTINCT proposer_pubkey) AS proposers,
           count(DISTINCT block_hash) FILTER (block_hash IN (SELECT block_hash FROM block_profitability)) AS measured_blocks
    FROM payload_deliveries GROUP BY slot
)
SELECT slot, blocks, builders, proposers, double_signers, measured_blocks
FROM slots JOIN signers USING (slot) WHERE blocks > 1
