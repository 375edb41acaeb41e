, small AS (
    SELECT sender_id, receiver_id, step, CAST(round(amount * 100) AS BIGINT) AS cents
    FROM silver
    WHERE transaction_type IN ('TRANSFER', 'CASH_OUT') AND amount <= 200000 AND NOT isnan(amount)
),
windows AS (
    SELECT e.sender_id, e.step AS end_step, count(*) AS payments,
           count(DISTINCT s.receiver_id) AS receivers, sum(s.cents) AS cents
    FROM (SELECT DISTINCT sender_id, step FROM small) e
    JOIN small s ON s.sender_id = e.sender_id AND s.step BETWEEN e.step - 23 AND e.step
    GROUP BY e.sender_id, e.step
)
SELECT sender_id, end_step, payments, receivers, CAST(cents AS DOUBLE) / 100 AS total
FROM windows WHERE cents > 20000000
QUALIFY row_number() OVER (PARTITION BY sender_id ORDER BY cents DESC, end_step) = 1
