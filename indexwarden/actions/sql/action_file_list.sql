-- The action files with their feed and date.
SELECT * FROM (
    SELECT split_part(file_path, '/', 2) AS feed, try_cast(file_path[-14:-5] AS DATE) AS file_date,
           content
    FROM drop_files
    WHERE regexp_full_match(file_path, 'actions/[^/]+/corporateactions-\d{4}-\d\d-\d\d\.csv')
)
WHERE file_date IS NOT NULL
