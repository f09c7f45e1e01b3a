WITH suites AS (
    SELECT unnest(['corporate_action', 'sector_reconciliation', 'duplicate_timespan', 'day_shift',
                   'import_health']) AS suite
), files AS (
    SELECT split_part(file_path, '/', 2) AS desk,
           try_cast(split_part(file_path, '/', 3) AS DATE) AS report_day,
           split_part(file_path, '/', 4)[:-6] AS suite, try_cast(content AS JSON) AS document,
           true AS is_present
    FROM drop_files
    WHERE regexp_full_match(file_path, 'status/[^/]+/\d{4}-\d\d-\d\d/[^/]+\.json')
      AND report_day IS NOT NULL AND suite IN (FROM suites)
), entries AS (
    SELECT desk, report_day, suite, e.key AS check_label, e.value ->> '$' AS text,
           e.type = 'VARCHAR' AS is_text
    FROM (FROM files WHERE json_type(document, '$.checks') = 'OBJECT'), json_each(document, '$.checks') e
    QUALIFY row_number() OVER (PARTITION BY desk, report_day, suite, e.key ORDER BY e.id DESC) = 1
), judged AS (
    SELECT desk, report_day, suite,
           CASE WHEN is_present IS NULL THEN 'missing' WHEN is_readable IS NOT TRUE THEN 'unreadable'
                WHEN starts_with(document ->> '$.timestamp', report_day::VARCHAR) IS NOT TRUE
                    THEN 'stale' END AS problem
    FROM (SELECT DISTINCT desk, report_day, suites.suite FROM files, suites)
    NATURAL LEFT JOIN files
    NATURAL LEFT JOIN (
        SELECT desk, report_day, suite, bool_and(is_text) AS is_readable FROM entries GROUP BY ALL)
)
SELECT *, CASE WHEN status = 'ERROR' THEN 'orange' WHEN status LIKE '%CHECK%' THEN 'red'
               ELSE 'green' END AS colour
FROM (
    SELECT desk, report_day, suite, check_label, text AS status, problem
    FROM judged NATURAL JOIN entries WHERE problem IS NULL
    UNION ALL
    SELECT desk, report_day, suite, suite, 'ERROR', problem FROM judged WHERE problem IS NOT NULL
)
