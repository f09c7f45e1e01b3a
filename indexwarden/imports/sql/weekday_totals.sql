-- The volume of each weekday of the last year that has a run.
SELECT end_time::DATE AS run_date, sum(no_of_cas)::BIGINT AS total FROM import_runs
WHERE run_date >= DATE '2026-09-16' - 365 AND isodow(run_date) < 6 GROUP BY ALL
