-- DuckDB's levenshtein counts bytes, so each pair's code points are first mapped to single bytes.
WITH master AS (
    SELECT * FROM ({{valid_attributes}}) WHERE entity_type = 'security' AND string_value IS NOT NULL
), pairs AS (
    SELECT DISTINCT entity_id AS security_id, a.string_value AS security_name,
           b.string_value AS house_name
    FROM master a JOIN master b USING (entity_id)
    WHERE a.name = 'Name' AND a.provider_query_id = 1
      AND b.name = 'HouseName' AND b.provider_query_id = 42
), forms AS (
    SELECT *,
           list_transform([security_name, house_name], lambda n:
               trim(regexp_replace(lower(n), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS plain,
           list_sort(list_distinct(string_split(' ' || plain[1] || plain[2], ''))) AS letters,
           array_to_string(letters, '') AS used,
           array_to_string(list_transform(letters, lambda l, i: chr(i::INT)), '') AS bytes
    FROM pairs
)
SELECT security_id, security_name, house_name,
       CASE WHEN security_name = house_name THEN 'same'
            WHEN lower(security_name) = lower(house_name) THEN 'case'
            WHEN plain[1] = plain[2] THEN 'spacing' ELSE 'different' END AS grade,
       levenshtein(translate(plain[1], used, bytes), translate(plain[2], used, bytes))::INT AS distance
FROM forms
