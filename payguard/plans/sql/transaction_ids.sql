SELECT file_path, line_no, transaction_id FROM (
    SELECT *, sha256(concat_ws('||', CAST(step AS VARCHAR), type, amount_txt, nameOrig, nameDest)) AS transaction_id
    FROM (SELECT l.*,
                 CASE WHEN amount IS NULL THEN NULL
                      WHEN isnan(amount) THEN 'NaN'
                      WHEN amount <> 0 AND abs(amount) >= 1e7 THEN
                           (CASE WHEN amount < 0 THEN '-' ELSE '' END)
                           || left(rtrim(split_part(CAST(abs(amount) AS VARCHAR), '.', 1) || split_part(CAST(abs(amount) AS VARCHAR), '.', 2), '0'), 1)
                           || '.'
                           || coalesce(nullif(substr(rtrim(split_part(CAST(abs(amount) AS VARCHAR), '.', 1) || split_part(CAST(abs(amount) AS VARCHAR), '.', 2), '0'), 2), ''), '0')
                           || 'E' || CAST(length(split_part(CAST(abs(amount) AS VARCHAR), '.', 1)) - 1 AS VARCHAR)
                      ELSE CAST(amount AS VARCHAR) END AS amount_txt
          FROM payment_lines l))
