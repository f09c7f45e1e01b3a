SELECT c.config_id, c.listing_id, c.price_type, c.provider_query_id, a.currency, a.valid_from,
       a.valid_to, r.currency_to, r.factor
FROM config_listings c
JOIN master_attributes a
    ON a.entity_type = 'listing' AND a.name = 'Currency' AND a.entity_id = c.listing_id
JOIN static_data r ON r.kind = 'rate' AND r.currency_from = a.currency
WHERE c.price_type IN ('CLOSE', 'REALTIME') AND c.listing_currency_override IS NULL
  AND a.currency IN ('CNY', 'GBX', 'ILA', 'KWF', 'ZAC') AND a.valid_to >= DATE '2026-09-16'
