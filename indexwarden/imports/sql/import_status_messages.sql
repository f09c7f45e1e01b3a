WITH latest AS (
    FROM import_runs WHERE end_time >= TIMESTAMP '2026-09-14' ORDER BY end_time DESC, id DESC LIMIT 1
), lists AS (
    SELECT check_name, list(id ORDER BY end_time, id) AS ids FROM ({{import_run_findings}}) GROUP BY ALL
), wordings (check_name, suffix, clear) AS (VALUES
    ('non_success', '', 'all runs status=success'),
    ('count_mismatch', '', 'total_securities == done_securities for all runs'),
    ('long_run', ' (run duration > 10 min)', 'all runs completed within 10 min'),
    ('gap', ' (gap since previous run > 20 min)', 'no gaps > 20 min between runs')
)
SELECT check_name,
       coalesce('CHECK: ids ' || if(check_name = 'gap', ids, list_reverse(ids))::VARCHAR || suffix,
                'CLEAR: ' || clear) AS message
FROM wordings LEFT JOIN lists USING (check_name) WHERE EXISTS (FROM latest)
UNION ALL
SELECT 'latest_status', coalesce(
    (SELECT if(status = 'success', 'CLEAR', 'CHECK') || ': id ' || id || ' status='
            || coalesce(status, 'None') FROM latest),
    'CHECK: no rows found in last 3 days')
