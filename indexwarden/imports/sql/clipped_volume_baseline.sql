WITH RECURSIVE passes AS (
    SELECT 0 AS pass, run_date, total, false AS dropped, true AS goes_on
    FROM ({{weekday_totals}}) WHERE total IS NOT NULL
    UNION ALL
    SELECT pass + 1, run_date, total, is_far, bool_or(is_far) OVER () FROM (
        SELECT *, coalesce(abs(total - avg(total) OVER ()) > 2 * stddev_samp(total) OVER (), false)
                      AS is_far
        FROM passes WHERE goes_on AND NOT dropped)
)
SELECT run_date, total AS volume, max(pass) FILTER (dropped) AS dropped_in,
       (SELECT avg(total) FROM passes WHERE NOT goes_on) AS baseline_mean,
       (SELECT stddev_samp(total) FROM passes WHERE NOT goes_on) AS baseline_std
FROM passes GROUP BY run_date, total
