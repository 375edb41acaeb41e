SELECT CAST((SELECT count(*) FROM keyed) AS BIGINT) AS total_records,
       CAST((SELECT count(*) FROM keyed) - (SELECT count(*) FROM quarantine) AS BIGINT) AS valid_records,
       CAST((SELECT count(*) FROM quarantine) AS BIGINT) AS invalid_records,
       coalesce(CAST((SELECT count(*) FROM quarantine) AS DOUBLE) / nullif((SELECT count(*) FROM keyed), 0), 0.0) AS failure_rate,
       CAST(NULL AS BIGINT) AS aggregated_records,
       'silver' AS metric_type
