SELECT *, date_diff('microsecond', gap_start, gap_end) / 60e6 AS gap_minutes FROM (
    SELECT id AS previous_id, lead(id) OVER in_order AS next_id, end_time AS gap_start,
           coalesce(lead(end_time) OVER in_order, TIMESTAMP '2026-09-16 19:30:00') AS gap_end
    FROM import_runs WHERE end_time <= TIMESTAMP '2026-09-16 19:30:00'
    WINDOW in_order AS (ORDER BY end_time, id)
)
WHERE gap_end > gap_start + INTERVAL 20 MINUTE
