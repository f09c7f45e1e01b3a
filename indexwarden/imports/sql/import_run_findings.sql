WITH recent AS (
    SELECT *, lag(end_time) OVER in_order AS previous_end, lead(id) OVER in_order IS NULL AS is_last
    FROM import_runs WHERE end_time >= TIMESTAMP '2026-09-14'
    WINDOW in_order AS (ORDER BY end_time, id)
)
SELECT * FROM (
    SELECT id, unnest([
        if(status IS DISTINCT FROM 'success', 'non_success', NULL),
        if(status IS DISTINCT FROM 'success' AND is_last, 'latest_status', NULL),
        if(total_securities IS DISTINCT FROM done_securities, 'count_mismatch', NULL),
        if(end_time > start_time + INTERVAL 10 MINUTE, 'long_run', NULL),
        if(end_time > previous_end + INTERVAL 20 MINUTE, 'gap', NULL)]) AS check_name,
        end_time, status
    FROM recent
)
WHERE check_name IS NOT NULL
