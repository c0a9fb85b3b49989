WITH stored AS (SELECT * FROM payload_deliveries)
SELECT DISTINCT * FROM stored
