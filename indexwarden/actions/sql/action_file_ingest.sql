WITH lines AS (
    SELECT feed, file_date, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM ({{action_file_list}})
), split AS (
    SELECT feed, file_date, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')) AS fields
    FROM lines WHERE line <> ''
), typed AS (
    SELECT feed, file_date, if(len(fields) = 8, fields, NULL) AS f,
           if(regexp_full_match(f[7], '\d{8}') AND f[7] >= '0001',
              try_cast(f[7][1:4] || '-' || f[7][5:6] || '-' || f[7][7:8] AS DATE), NULL) AS day
    FROM split
)
SELECT feed, file_date, f[1] AS isin, f[2] AS ric, f[3] AS constituent_name, f[4] AS action_type,
       f[5] AS action_category, f[6] AS status, day AS effective_date, f[8] AS remark,
       CASE WHEN f IS NULL THEN 'field_count' WHEN day IS NULL THEN 'bad_date' END AS problem
FROM typed
