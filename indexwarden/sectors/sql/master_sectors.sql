-- Each security's ISINs of the day, with each of its sector codes of the day.
WITH master AS (SELECT * FROM ({{valid_attributes}}) WHERE entity_type = 'security')
SELECT i.entity_id AS security_id, i.string_value AS isin, e.int_value AS code
FROM master i LEFT JOIN master e ON e.entity_id = i.entity_id AND e.name = 'EconomyId'
WHERE i.name = 'ISIN' AND i.string_value IS NOT NULL
