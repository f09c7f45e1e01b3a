SELECT isin, action_type, effective_date, min(file_date) AS first_file_date,
       max(file_date) AS last_file_date,
       min(file_date) FILTER (status = 'confirmed') AS first_confirmed_date, count(*) AS n_lines
FROM ({{action_file_ingest}}) WHERE problem IS NULL AND isin IS NOT NULL GROUP BY ALL
