WITH days AS (
    SELECT variation_id,
           unnest(generate_series(min(valid_from), DATE '2026-09-16', INTERVAL 1 DAY))::DATE
               AS valid_from
    FROM index_timespans SEMI JOIN index_variations USING (variation_id)
    WHERE type = 'Open' GROUP BY variation_id
), expected AS (
    SELECT *, unnest(if(valid_from < DATE '2026-09-16', ['Open', 'Close'], ['Open'])) AS type
    FROM days WHERE isodow(valid_from) < 6
)
SELECT variation_id, valid_from AS snapshot_day, type AS snapshot_type,
       count(timespan_id) AS n_timespans, if(n_timespans = 0, 'missing', 'duplicate') AS problem
FROM expected LEFT JOIN index_timespans USING (variation_id, valid_from, type)
GROUP BY variation_id, valid_from, type HAVING n_timespans <> 1
