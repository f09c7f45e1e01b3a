WITH master AS (
    SELECT entity_id AS security_id, name, string_value AS value FROM ({{valid_attributes}})
    WHERE entity_type = 'security'
), held AS (
    SELECT value FROM ({{described_members}}) JOIN master USING (security_id)
    WHERE name = 'ISIN' AND client_id = 3 AND type = 'Open' AND snapshot_day = DATE '2026-09-16'
      AND fraction <> 0
)
SELECT p.isin, n.value AS security_name, b.action_name, b.effective_date,
       d.gross_distribution_rate AS gross_amount, d.non_taxable_amount, d.pid, d.non_pid, d.currency,
       p.last_updated_at
FROM booked_actions b
JOIN provider_actions p ON p.provider_event_id = b.provider_action_id
JOIN master i ON i.name = 'ISIN' AND i.security_id = b.security_id AND i.value = p.isin
JOIN master n ON n.name = 'Name' AND n.security_id = b.security_id
LEFT JOIN ({{dividend_amount_validation}}) d USING (action_id)
WHERE p.provider_id = 7 AND p.status_id = 2 AND p.last_updated_at >= TIMESTAMP '2026-09-16'
  AND p.isin IN (FROM held) AND b.effective_date BETWEEN DATE '2026-09-16' AND DATE '2026-09-21'
QUALIFY row_number() OVER (PARTITION BY p.isin, b.action_name, b.effective_date
                           ORDER BY p.last_updated_at DESC, b.action_id DESC, n.value NULLS LAST) = 1
