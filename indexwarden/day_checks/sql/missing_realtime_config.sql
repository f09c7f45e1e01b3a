SELECT DISTINCT config_id,
       if(stock_exchange_id IN (72, 64, 83, 79, 90, 95, 88, 105, 8, 70), 38, 6)::BIGINT
           AS provider_query_id,
       'REALTIME' AS price_type, listing_id,
       if(currency IN ('CNH', 'GBP', 'KWD', 'ILS', 'ZAR'), currency, NULL) AS currency_override,
       1 AS flag
FROM ({{described_members}})
SEMI JOIN index_variations USING (variation_id)
ANTI JOIN (FROM config_listings WHERE price_type = 'REALTIME') USING (config_id, listing_id)
WHERE type = 'Open' AND snapshot_day = DATE '2026-09-16' AND variation_id IN (
    SELECT entity_id FROM ({{valid_attributes}})
    WHERE entity_type = 'variation' AND name = 'IsEnabledForRealtime' AND bool_value = 1)
