SELECT 'import_health' AS suite, DATE '2026-09-16' AS as_of, 1 AS attempt, count(*) AS n_findings
FROM ({{import_run_findings}})
UNION ALL
SELECT 'duplicate_timespan', DATE '2026-09-16', 2, count(*) FROM ({{duplicate_timespan_job}})
UNION ALL
SELECT 'sector_reconciliation', DATE '2026-09-16', 2, count(*)
FROM ({{sector_reconciliation_job}}) WHERE NOT (name_match AND num_match)
