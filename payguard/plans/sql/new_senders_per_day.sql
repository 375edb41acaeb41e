SELECT d.ingestion_date,
       (SELECT count(*) FROM (SELECT sender_id, min(ingestion_date) AS f FROM silver GROUP BY sender_id) x
         WHERE x.f = d.ingestion_date) AS new_senders,
       count(DISTINCT s.sender_id) AS active_senders
FROM (SELECT DISTINCT ingestion_date FROM silver) d JOIN silver s USING (ingestion_date)
GROUP BY d.ingestion_date
