SELECT as_of, count(*) AS n_runs, count(*) FILTER (status IS DISTINCT FROM 'success') AS n_non_success,
       coalesce(sum(no_of_cas), 0)::BIGINT AS volume, last(id ORDER BY end_time, id) AS latest_id,
       last(status ORDER BY end_time, id) AS latest_status
FROM (SELECT *, end_time::DATE + unnest([0, 1, 2]) AS as_of FROM import_runs WHERE end_time NOT NULL)
GROUP BY as_of
