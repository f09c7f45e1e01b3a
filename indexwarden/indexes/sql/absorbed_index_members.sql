WITH absorbed AS (
    SELECT security_id, effective_date, action_id, successor_id FROM booked_actions
    WHERE effective_date < DATE '2026-09-16' AND successor_id <> security_id
    QUALIFY row_number() OVER (
        PARTITION BY security_id ORDER BY effective_date DESC, action_id DESC) = 1
), used AS (
    SELECT variation_id, max(timespan_id) AS timespan_id FROM index_timespans
    WHERE type = 'Open' AND valid_from = DATE '2026-09-16' AND variation_id IS NOT NULL GROUP BY ALL
)
SELECT absorbed.*, count(DISTINCT variation_id) AS n_variations,
       (DATE '2026-09-16' - effective_date)::INT AS days_overdue
FROM absorbed JOIN timespan_members USING (security_id) JOIN used USING (timespan_id)
WHERE fraction <> 0
GROUP BY ALL
