SELECT sender_id, txn_count, total_amount_sent FROM (
    SELECT sender_id, count(*) AS txn_count,
           CASE WHEN isnan(sum(amount)) THEN sum(amount)
                ELSE CAST(round(CAST(CAST(sum(amount) AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) END AS total_amount_sent
    FROM silver GROUP BY sender_id)
ORDER BY total_amount_sent DESC NULLS LAST, sender_id
LIMIT 20
