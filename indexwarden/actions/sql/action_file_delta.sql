WITH pairs AS (
    SELECT feed, file_date, lag(file_date) OVER (PARTITION BY feed ORDER BY file_date) AS previous_date
    FROM ({{action_file_list}}) QUALIFY previous_date IS NOT NULL
), actions AS (
    SELECT feed, file_date AS listed_on, isin, action_type, effective_date, max(status) AS status
    FROM ({{action_file_ingest}}) WHERE problem IS NULL AND isin IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT * FROM pairs JOIN actions USING (feed)
)
SELECT coalesce(n.feed, o.feed) AS feed, coalesce(n.file_date, o.file_date) AS file_date,
       coalesce(n.previous_date, o.previous_date) AS previous_date, coalesce(n.isin, o.isin) AS isin,
       coalesce(n.action_type, o.action_type) AS action_type,
       coalesce(n.effective_date, o.effective_date) AS effective_date,
       CASE WHEN o.isin IS NULL THEN 'added' WHEN n.isin IS NULL THEN 'removed' ELSE 'status' END
           AS change,
       o.status AS old_status, n.status AS new_status
FROM (SELECT * FROM sides WHERE listed_on = file_date) n
FULL JOIN (SELECT * FROM sides WHERE listed_on = previous_date) o
    ON n.feed = o.feed AND n.file_date = o.file_date AND n.isin = o.isin
    AND n.action_type IS NOT DISTINCT FROM o.action_type AND n.effective_date = o.effective_date
WHERE n.isin IS NULL OR o.isin IS NULL OR n.status IS DISTINCT FROM o.status
