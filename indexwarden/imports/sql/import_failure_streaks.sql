WITH runs AS (
    SELECT id, end_time, status, lead(end_time) OVER in_order AS next_end,
           count(*) FILTER (status = 'success') OVER in_order AS streak
    FROM import_runs WHERE end_time IS NOT NULL WINDOW in_order AS (ORDER BY end_time, id)
)
SELECT first(id ORDER BY end_time, id) AS first_id, last(id ORDER BY end_time, id) AS last_id,
       min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS n_runs,
       last(next_end ORDER BY end_time, id) AS recovered_at
FROM runs WHERE status IS DISTINCT FROM 'success' GROUP BY streak
