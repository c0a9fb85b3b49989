WITH n AS (SELECT count(*) AS c FROM block_profitability)
SELECT 'get_count' AS "check", CAST(c AS BIGINT) AS row_count FROM n
UNION ALL
SELECT 'get_one', CAST(c AS BIGINT) FROM n
