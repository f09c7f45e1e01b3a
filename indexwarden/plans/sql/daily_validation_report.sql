WITH suites (suite, position, n_findings, status) AS (
    SELECT 'corporate_action', 1, if(n_files > 0, n_late_actions + n_notices_due, NULL), status
    FROM ({{corporate_action_job}})
    UNION ALL
    SELECT 'sector_reconciliation', 2, count(*), if(count(*) > 0, 'CHECK', 'clear')
    FROM ({{sector_reconciliation_job}}) WHERE NOT (name_match AND num_match)
    UNION ALL
    SELECT 'duplicate_timespan', 3, count(*),
           coalesce(max(status), 'T: 16/09/2026 clear | T-1: 15/09/2026 clear')
    FROM ({{duplicate_timespan_job}})
    UNION ALL
    SELECT 'day_shift', 4, sum(n_findings)::BIGINT, max(summary) FROM ({{day_shift_job}})
)
SELECT *, CASE WHEN status = 'ERROR' THEN 'orange' WHEN status LIKE '%CHECK%' THEN 'red'
               ELSE 'green' END AS colour
FROM suites
