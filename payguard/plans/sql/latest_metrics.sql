-- standalone
SELECT DISTINCT * FROM dq_metrics
WHERE metric_type = 'silver'
  AND created_timestamp = (SELECT max(created_timestamp) FROM dq_metrics WHERE metric_type = 'silver')
