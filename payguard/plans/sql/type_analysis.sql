SELECT transaction_type, count(*) AS total_transactions,
       CASE WHEN isnan(sum(amount)) THEN sum(amount)
            ELSE CAST(round(CAST(CAST(sum(amount) AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) END AS total_amount,
       CASE WHEN isnan(avg(amount)) THEN avg(amount)
            ELSE CAST(round(CAST(CAST(avg(amount) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS avg_amount
FROM silver GROUP BY transaction_type
ORDER BY total_amount DESC NULLS LAST, transaction_type
