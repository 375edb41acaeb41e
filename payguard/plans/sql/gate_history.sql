-- standalone
WITH silver AS (
    SELECT DISTINCT pipeline_run_id, created_timestamp, failure_rate FROM dq_metrics WHERE metric_type = 'silver'
), bounded AS (
    SELECT *, (SELECT min(n.created_timestamp) FROM silver n WHERE n.created_timestamp > s.created_timestamp) AS next_ts
    FROM silver s
)
SELECT pipeline_run_id, created_timestamp, failure_rate,
       coalesce(failure_rate <= 0.05, false) AS passed,
       EXISTS (SELECT 1 FROM dq_metrics g WHERE g.metric_type = 'gold'
               AND g.created_timestamp >= b.created_timestamp
               AND (b.next_ts IS NULL OR g.created_timestamp < b.next_ts)) AS had_gold
FROM bounded b
