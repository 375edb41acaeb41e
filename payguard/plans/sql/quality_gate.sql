-- standalone
WITH latest AS (
    SELECT DISTINCT pipeline_run_id, failure_rate FROM dq_metrics
    WHERE metric_type = 'silver'
      AND created_timestamp = (SELECT max(created_timestamp) FROM dq_metrics WHERE metric_type = 'silver')
)
SELECT l.pipeline_run_id, l.failure_rate, 0.05 AS threshold,
       CASE WHEN l.pipeline_run_id IS NULL THEN true ELSE coalesce(l.failure_rate <= 0.05, false) END AS passed
FROM (SELECT 1 AS one) o LEFT JOIN latest l ON true
