WITH registry AS (SELECT * FROM block_builders)
SELECT builder_pubkey, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT description) + max(CASE WHEN description IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS n_descriptions,
       count(DISTINCT struct_pack(builder_pubkey, description, is_high_prio, is_blacklisted,
                                  collateral_wei, created_at, updated_at)) = 1 AS exact_repeat
FROM registry GROUP BY builder_pubkey HAVING count(*) > 1
