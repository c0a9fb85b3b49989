WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY builder_pubkey
                                 ORDER BY updated_at DESC NULLS LAST, description ASC NULLS LAST,
                                          created_at ASC NULLS LAST, is_high_prio ASC NULLS LAST,
                                          is_blacklisted ASC NULLS LAST, collateral_wei ASC NULLS LAST) AS rn
    FROM block_builders
)
SELECT builder_pubkey, description, is_high_prio, is_blacklisted, collateral_wei, created_at, updated_at
FROM ranked WHERE rn = 1
