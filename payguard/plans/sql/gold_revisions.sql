, revised AS (
    SELECT valid_from AS run_date, ingestion_date FROM versions
    UNION
    SELECT valid_to, ingestion_date FROM versions WHERE valid_to IS NOT NULL
),
states AS (
    SELECT r.run_date, v.*,
           valid_from <= run_date AND (valid_to IS NULL OR valid_to > run_date) AS after_run,
           valid_from < run_date AND (valid_to IS NULL OR valid_to >= run_date) AS before_run
    FROM revised r JOIN versions v USING (ingestion_date)
)
SELECT run_date, ingestion_date,
       count(*) FILTER (WHERE after_run) AS transactions,
       count(*) FILTER (WHERE after_run AND isFraud = 1) AS frauds,
       coalesce(sum(amount) FILTER (WHERE after_run AND isFraud = 1), 0) AS fraud_amount,
       count(*) FILTER (WHERE after_run) - count(*) FILTER (WHERE before_run) AS transactions_change
FROM states GROUP BY run_date, ingestion_date
