SELECT * FROM (
    SELECT id, unnest([
        if(status IS DISTINCT FROM 'success', 'non_success', NULL),
        if(total_securities IS DISTINCT FROM done_securities, 'count_mismatch', NULL),
        if(end_time > start_time + INTERVAL 10 MINUTE, 'long_run', NULL)]) AS alert,
        end_time, date_diff('microsecond', start_time, end_time) / 60e6 AS run_minutes
    FROM import_runs WHERE end_time IS NOT NULL
)
WHERE alert IS NOT NULL
