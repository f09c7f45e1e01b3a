SELECT DISTINCT l.listing_id, a.stock_exchange_id, s.mic,
       CASE WHEN a.stock_exchange_id IS NULL THEN 'no_exchange' WHEN s.mic IS NULL THEN 'no_mic'
            ELSE 'ok' END AS state
FROM listings l
LEFT JOIN ({{valid_attributes}}) a
    ON a.entity_type = 'listing' AND a.name = 'StockExchangeId' AND a.entity_id = l.listing_id
LEFT JOIN static_data s ON s.kind = 'mic' AND s.stock_exchange_id = a.stock_exchange_id
    AND DATE '2026-09-16' BETWEEN s.valid_from AND s.valid_to
