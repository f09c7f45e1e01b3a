SELECT client_id, security_id, isin, action_type, effective_date, notice_date,
       count(DISTINCT variation_id) AS n_variations
FROM ({{action_notices}})
JOIN ({{valid_attributes}}) ON entity_type = 'security' AND name = 'ISIN' AND string_value = isin
JOIN ({{described_members}}) ON security_id = entity_id
WHERE notice_date >= DATE '2026-09-16' AND type = 'Open' AND snapshot_day = DATE '2026-09-16'
  AND fraction <> 0 AND client_id IS NOT NULL
GROUP BY ALL
