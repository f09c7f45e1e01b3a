WITH marked AS (
    SELECT *, end_time > lag(end_time) OVER (ORDER BY end_time, id) + INTERVAL 20 MINUTE AS breaks
    FROM import_runs WHERE end_time IS NOT NULL
)
SELECT min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS n_runs,
       count(*) FILTER (status IS DISTINCT FROM 'success') AS n_non_success
FROM (SELECT *, count(*) FILTER (breaks) OVER (ORDER BY end_time, id) AS session FROM marked)
GROUP BY session
