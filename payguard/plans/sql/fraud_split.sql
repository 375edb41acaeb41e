SELECT 'Fraud' AS Category, CAST(coalesce(sum(total_frauds), 0) AS BIGINT) AS Count FROM gold
UNION ALL
SELECT 'Non Fraud', CAST(coalesce(sum(total_transactions), 0) - coalesce(sum(total_frauds), 0) AS BIGINT) FROM gold
