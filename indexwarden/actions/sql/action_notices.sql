WITH actions AS (
    SELECT DISTINCT isin, ric, constituent_name, action_type, effective_date
    FROM ({{action_file_ingest}})
    WHERE problem IS NULL AND file_date = DATE '2026-09-15' AND status = 'confirmed'
      AND (regexp_matches(action_type, 'merger|takeover') OR action_category LIKE '%delist%')
), earlier AS (
    SELECT DISTINCT effective_date, effective_date - unnest(range(1, 120))::INT AS notice_date
    FROM actions
), third AS (
    SELECT * FROM earlier
    WHERE isodow(notice_date) < 6 AND notice_date NOT IN (
        SELECT holiday FROM static_data WHERE kind = 'holiday' AND calendar_id = 134
          AND holiday BETWEEN DATE '2026-08-04' AND DATE '2026-10-27')
    QUALIFY row_number() OVER (PARTITION BY effective_date ORDER BY notice_date DESC) = 3
)
SELECT *, if(notice_date = DATE '2026-09-16', 'Yes', 'No') AS send_notice_today
FROM actions JOIN third USING (effective_date)
