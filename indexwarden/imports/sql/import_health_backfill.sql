WITH runs AS (
    SELECT *, end_time::DATE AS day FROM import_runs
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of FROM runs
), recent AS (
    SELECT *, lag(end_time) OVER (PARTITION BY as_of ORDER BY end_time, id) AS previous_end
    FROM days JOIN runs ON day BETWEEN as_of - 2 AND as_of
), run_counts AS (
    SELECT as_of,
           last(status IS DISTINCT FROM 'success' ORDER BY end_time, id)::BIGINT AS latest_status,
           count(*) FILTER (status IS DISTINCT FROM 'success') AS non_success,
           count(*) FILTER (total_securities IS DISTINCT FROM done_securities) AS count_mismatch,
           count(*) FILTER (end_time > start_time + INTERVAL 10 MINUTE) AS long_run,
           count(*) FILTER (end_time > previous_end + INTERVAL 20 MINUTE) AS gap
    FROM recent GROUP BY as_of
), history AS (
    SELECT *, avg(total) OVER (PARTITION BY as_of) AS mean,
           stddev_samp(total) OVER (PARTITION BY as_of) AS deviation
    FROM days
    JOIN (SELECT day, sum(no_of_cas)::BIGINT AS total FROM runs WHERE isodow(day) < 6 GROUP BY day)
        ON day BETWEEN as_of - 365 AND as_of
), volume_counts AS (
    SELECT as_of,
           count(*) FILTER (day >= as_of - 2 AND abs(coalesce(total, 0) - mean) > 2 * deviation)
               AS volume
    FROM history WHERE deviation > 0 GROUP BY as_of
)
SELECT *, if(n_findings = 0, 'CLEAR', 'CHECK') AS verdict FROM (
    FROM (FROM run_counts LEFT JOIN volume_counts USING (as_of))
    UNPIVOT INCLUDE NULLS (n_findings FOR check_name IN (
        latest_status, non_success, count_mismatch, long_run, gap, volume))
    UNION ALL
    SELECT as_of, 'latest_status', NULL FROM days ANTI JOIN run_counts USING (as_of)
)
