-- Every combination of the identifiers that a member listing has on the day.
WITH master AS (
    SELECT entity_id AS listing_id, * FROM ({{valid_attributes}}) WHERE entity_type = 'listing'
)
SELECT DISTINCT * FROM (SELECT DISTINCT listing_id FROM timespan_members)
NATURAL LEFT JOIN (SELECT listing_id, stock_exchange_id FROM master WHERE name = 'StockExchangeId')
NATURAL LEFT JOIN (SELECT listing_id, currency FROM master WHERE name = 'Currency')
NATURAL LEFT JOIN (SELECT listing_id, string_value AS ric FROM master WHERE name = 'RIC')
NATURAL LEFT JOIN (
    SELECT listing_id, string_value AS house_symbol FROM master WHERE name = 'HouseSymbol')
NATURAL LEFT JOIN (
    SELECT listing_id, string_value AS terminal_ticker FROM master
    WHERE name = 'TerminalTicker' AND provider_query_id = 22)
NATURAL LEFT JOIN (
    SELECT listing_id, string_value AS exchange_ticker FROM master WHERE name = 'ExchangeTicker')
NATURAL LEFT JOIN (SELECT listing_id, string_value AS sedol FROM master WHERE name = 'Sedol')
