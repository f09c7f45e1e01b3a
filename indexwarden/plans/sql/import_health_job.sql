WITH verdicts AS (
    SELECT check_name,
           if(message LIKE '%no rows found%', NULL,
              (SELECT count(*) FROM ({{import_run_findings}}) f WHERE f.check_name = m.check_name))
               AS n_findings,
           message
    FROM ({{import_status_messages}}) m
    UNION ALL
    SELECT 'volume', if(deviation > 0, coalesce(len(days), 0), NULL),
           CASE WHEN coalesce(deviation, 0) = 0 THEN 'CHECK: not enough history to build baseline'
                WHEN days IS NULL THEN
                    printf('CLEAR: CA volume within 2.0 std of baseline (mean=%d)', mean)
                ELSE printf('CHECK: unusual CA volume on [''%s''] (baseline mean=%d, std=%d)',
                            array_to_string(days, ''', '''), mean, round_even(deviation, 0)::BIGINT) END
    FROM (
        SELECT round_even(max(baseline_mean), 0)::BIGINT AS mean, max(baseline_std) AS deviation,
               list(run_date ORDER BY run_date) FILTER (unusual AND run_date >= DATE '2026-09-14')
                   AS days
        FROM ({{import_volume_anomalies}}))
    WHERE EXISTS (FROM import_runs WHERE end_time >= TIMESTAMP '2026-09-14')
)
SELECT check_name, if(n_findings = 0, 'CLEAR', 'CHECK') AS verdict, n_findings, message FROM verdicts
