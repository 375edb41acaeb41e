, links AS MATERIALIZED (
    SELECT DISTINCT * FROM (
        SELECT sender_id AS a, receiver_id AS b FROM silver UNION ALL SELECT receiver_id, sender_id FROM silver)
    WHERE a <> b AND a LIKE 'C%' AND b LIKE 'C%'
),
senders AS MATERIALIZED (SELECT sender_id, count(*) AS frauds FROM silver WHERE isFraud = 1 GROUP BY sender_id HAVING count(*) >= 2),
walks AS (
    SELECT l.a, l.b, 1 AS hops FROM links l JOIN senders s ON s.sender_id = l.a
    UNION SELECT l.a, m.b, 2 FROM links l JOIN senders s ON s.sender_id = l.a JOIN links m ON m.a = l.b
    UNION SELECT l.a, n.b, 3 FROM links l JOIN senders s ON s.sender_id = l.a JOIN links m ON m.a = l.b JOIN links n ON n.a = m.b
)
SELECT w.a AS account_a, w.b AS account_b, min(w.hops) AS hops, any_value(x.frauds) AS frauds_a, any_value(y.frauds) AS frauds_b
FROM walks w JOIN senders x ON x.sender_id = w.a JOIN senders y ON y.sender_id = w.b
WHERE w.a < w.b GROUP BY w.a, w.b
