WITH unexpired AS (
    SELECT entity_id AS listing_id, * FROM master_attributes
    WHERE entity_type = 'listing' AND valid_to > DATE '2026-09-16'
), priced AS (
    SELECT security_id, listing_id, provider_query_id
    FROM ({{described_members}}) JOIN config_listings USING (config_id, listing_id)
    WHERE type = 'Open' AND snapshot_day = DATE '2026-09-16' AND price_type = 'REALTIME'
      AND provider_query_id IN (6, 38)
)
SELECT DISTINCT * FROM priced
ANTI JOIN (FROM unexpired WHERE name = 'ProviderSymbol') USING (listing_id, provider_query_id)
NATURAL LEFT JOIN (SELECT listing_id, string_value AS ric FROM unexpired WHERE name = 'RIC')
NATURAL LEFT JOIN (
    SELECT listing_id, int_value AS trading_status FROM unexpired
    WHERE name = 'TradingStatus' AND int_value <> 0)
