WITH described AS (
    SELECT description, count(DISTINCT builder_pubkey) AS n_keys
    FROM block_builders WHERE description IS NOT NULL GROUP BY description
)
SELECT d.description, a.k, a.v, CAST(d.n_keys AS BIGINT) AS n_keys
FROM described d JOIN builder_aliases a
  ON lower(trim(regexp_replace(d.description, '\s+', ' ', 'g')))
   = lower(trim(regexp_replace(a.k, '\s+', ' ', 'g')))
WHERE NOT EXISTS (SELECT 1 FROM builder_aliases x WHERE x.k = d.description)
