WITH announced AS (
    SELECT DISTINCT isin, effective_date FROM ({{action_file_ingest}})
    WHERE problem IS NULL AND file_date = DATE '2026-09-15' AND status = 'confirmed'
      AND isin IS NOT NULL
)
SELECT a.isin, a.effective_date, b.action_id, b.effective_date AS booked_date,
       CASE WHEN s.entity_id IS NULL THEN 'unknown_isin' WHEN b.action_id IS NULL THEN 'not_booked'
            WHEN a.effective_date = b.effective_date THEN 'booked' ELSE 'other_date' END AS state
FROM announced a
LEFT JOIN ({{valid_attributes}}) s
    ON s.entity_type = 'security' AND s.name = 'ISIN' AND s.string_value = a.isin
LEFT JOIN booked_actions b ON b.security_id = s.entity_id AND b.effective_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.isin, a.effective_date
    ORDER BY abs(b.effective_date - a.effective_date) NULLS LAST, b.effective_date, b.action_id) = 1
