SELECT *, coalesce(valid_from <= DATE '2026-09-16', false) AS in_force,
       valid_to > DATE '2026-09-16' AS outlasts_day
FROM master_attributes WHERE valid_to >= DATE '2026-09-16'
