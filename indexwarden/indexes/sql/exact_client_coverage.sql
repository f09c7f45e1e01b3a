-- The exact counts that approx_client_coverage estimates.
SELECT CASE WHEN client_id IS NULL AND snapshot_day IS NULL THEN 'all'
            WHEN client_id IS NULL THEN 'day' WHEN snapshot_day IS NULL THEN 'client'
            ELSE 'client_day' END AS level,
       client_id, snapshot_day, count(*) AS n_rows, count(DISTINCT security_id) AS n_securities
FROM ({{described_members}})
WHERE fraction <> 0 AND client_id NOT NULL AND snapshot_day NOT NULL AND security_id NOT NULL
GROUP BY CUBE (client_id, snapshot_day) HAVING n_rows > 0
