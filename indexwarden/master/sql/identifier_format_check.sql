WITH identifiers AS (
    SELECT DISTINCT name, entity_id, string_value AS identifier FROM ({{valid_attributes}})
    WHERE (entity_type, name) IN (('security', 'ISIN'), ('listing', 'Sedol')) AND identifier NOT NULL
), sums AS (
    SELECT *,
           list_transform(string_split(identifier, ''),
                          lambda c: strpos('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c)) AS worth,
           list_transform(string_split(reverse(array_to_string(worth, '')), ''),
                          lambda d, i: d::INT * if(i % 2 = 0, 2, 1)) AS doubled,
           if(name = 'ISIN', list_sum(list_transform(doubled, lambda d: d // 10 + d % 10)),
              list_sum(list_transform(worth, lambda w, i: w * [1, 3, 1, 7, 3, 9, 1][i]))) AS total,
           if(name = 'ISIN', regexp_full_match(identifier, '[A-Z]{2}[A-Z0-9]{9}[0-9]'),
              regexp_full_match(identifier, '[0-9B-DF-HJ-NP-TV-Z]{6}[0-9]')) AS well_formed
    FROM identifiers
)
SELECT name, entity_id, identifier, if(well_formed, 'check_digit', 'format') AS problem
FROM sums WHERE NOT well_formed OR total % 10 <> 0
