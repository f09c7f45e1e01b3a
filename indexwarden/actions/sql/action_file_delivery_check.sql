WITH files AS ({{action_file_list}}), days AS (
    SELECT unnest(generate_series(min(file_date), DATE '2026-09-15', INTERVAL 1 DAY))::DATE AS file_date
    FROM files
)
SELECT feed, file_date, strlen(content) AS size_bytes, size_bytes * 0.000977::DOUBLE AS size_kb,
       CASE WHEN content IS NULL THEN 'missing' WHEN size_kb < 100 THEN 'small' ELSE 'ok' END AS state
FROM (SELECT DISTINCT feed FROM files)
JOIN days ON isodow(days.file_date) < 6
LEFT JOIN files USING (feed, file_date)
