WITH overrides AS ({{missing_currency_override}}), counts (position, check_id, n_findings) AS (
    SELECT 1, '4', count(*) FROM ({{missing_realtime_config}})
    UNION ALL SELECT 2, '4.1', count(*) FROM ({{missing_realtime_symbol}})
    UNION ALL SELECT 3, '5 CLOSE', count(*) FROM overrides WHERE price_type = 'CLOSE'
    UNION ALL SELECT 4, '5 REALTIME', count(*) FROM overrides WHERE price_type = 'REALTIME'
    UNION ALL SELECT 5, '6', count(*) FROM ({{incomplete_member_identifiers}})
    UNION ALL SELECT 6, '6.1', count(*) FROM ({{incomplete_fixing_identifiers}})
    UNION ALL SELECT 7, '12', count(*) FROM ({{ric_symbol_mismatch}})
    UNION ALL SELECT 8, '14', count(*) FROM ({{security_name_mismatch}})
    UNION ALL SELECT 9, '15', count(*) FROM ({{duplicate_provider_symbols}})
), verdicts AS (
    SELECT *, if(n_findings > 0, 'CHECK', 'clear') AS verdict FROM counts
)
SELECT check_id, n_findings, verdict,
       (SELECT string_agg(check_id || ': ' || verdict, ' | ' ORDER BY position) FROM verdicts)
           AS summary
FROM verdicts
