WITH securities AS (
    SELECT entity_id AS security_id, * FROM ({{valid_attributes}}) WHERE entity_type = 'security'
), members AS (
    SELECT security_id, listing_id FROM listings
    WHERE security_type = 'Common Stock' AND listing_id IN (
        SELECT listing_id FROM ({{described_members}})
        WHERE client_id = 3 AND snapshot_day = DATE '2026-09-16' AND config_id = timespan_config
          AND type IN ('Open', 'Rebalance', 'Fixing'))
), wide AS (
    SELECT * FROM members
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS country FROM securities WHERE name = 'Country')
    NATURAL LEFT JOIN (SELECT security_id, string_value AS isin FROM securities WHERE name = 'ISIN')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS security_name FROM securities WHERE name = 'Name')
    NATURAL LEFT JOIN ({{listing_identifiers}})
    NATURAL LEFT JOIN (
        SELECT stock_exchange_id, mic FROM static_data
        WHERE kind = 'mic' AND DATE '2026-09-16' BETWEEN valid_from AND valid_to)
    NATURAL LEFT JOIN (
        SELECT security_id, int_value AS economy_id FROM securities
        WHERE name = 'EconomyId' AND provider_query_id = 1)
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS economy_name FROM securities
        WHERE name = 'EconomyName' AND provider_query_id = 1)
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS house_name FROM securities WHERE name = 'HouseName')
)
SELECT * FROM wide
EXCEPT
SELECT * FROM wide WHERE COLUMNS(* EXCLUDE (house_symbol)) IS NOT NULL AND trim(sedol, ' ') <> ''
