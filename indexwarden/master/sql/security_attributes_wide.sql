WITH master AS (
    SELECT entity_id AS security_id, * FROM ({{valid_attributes}}) WHERE entity_type = 'security'
), wide AS (
    SELECT DISTINCT * FROM (SELECT security_id FROM listings)
    NATURAL LEFT JOIN (SELECT security_id, string_value AS isin FROM master WHERE name = 'ISIN')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS security_name FROM master WHERE name = 'Name')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS house_name FROM master WHERE name = 'HouseName')
    NATURAL LEFT JOIN (SELECT security_id, string_value AS country FROM master WHERE name = 'Country')
    NATURAL LEFT JOIN (SELECT security_id, int_value AS economy_id FROM master WHERE name = 'EconomyId')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS economy_name FROM master WHERE name = 'EconomyName')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS industry_code FROM master WHERE name = 'IndustryCode')
)
SELECT *, count(*) OVER (PARTITION BY security_id) AS n_combinations FROM wide
