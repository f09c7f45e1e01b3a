WITH master AS (
    SELECT entity_id AS security_id, * FROM ({{valid_attributes}}) WHERE entity_type = 'security'
), held AS (
    SELECT security_id FROM ({{described_members}})
    WHERE client_id = 3 AND snapshot_day = DATE '2026-09-16' AND fraction <> 0
      AND type IN ('Open', 'Rebalance', 'Fixing')
    INTERSECT SELECT security_id FROM listings WHERE security_type = 'Common Stock'
)
SELECT DISTINCT * FROM held
NATURAL JOIN (SELECT security_id, string_value AS isin FROM master WHERE name = 'ISIN')
NATURAL JOIN (
    SELECT security_id, string_value AS security_name FROM master
    WHERE name = 'Name' AND provider_query_id = 1)
NATURAL JOIN (
    SELECT security_id, string_value AS house_name FROM master
    WHERE name = 'HouseName' AND provider_query_id = 42)
WHERE (lower(security_name) = lower(house_name)) IS NOT TRUE
