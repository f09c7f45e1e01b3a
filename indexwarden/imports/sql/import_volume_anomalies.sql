WITH days AS (
    SELECT *, if(run_date < DATE '2026-09-14', total, NULL) AS earlier FROM ({{weekday_totals}})
)
SELECT run_date, coalesce(total, 0) AS volume, avg(total) OVER () AS baseline_mean,
       stddev_samp(total) OVER () AS baseline_std,
       (volume - baseline_mean) / nullif(baseline_std, 0) AS z,
       (volume - avg(earlier) OVER ()) / nullif(stddev_samp(earlier) OVER (), 0) AS z_prior,
       abs(z) > 2 AS unusual
FROM days
