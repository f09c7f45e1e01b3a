WITH members AS (
    SELECT m.*, l.security_id AS master_security, (
        SELECT list(a.stock_exchange_id) FROM master_attributes a
        WHERE entity_type = 'listing' AND name = 'StockExchangeId' AND entity_id = m.listing_id
          AND a.stock_exchange_id IS NOT NULL AND snapshot_day BETWEEN valid_from AND valid_to
    ) AS master_exchanges
    FROM ({{described_members}}) m JOIN listings l USING (listing_id) WHERE snapshot_day IS NOT NULL
)
SELECT listing_id, field, member_value, count(DISTINCT timespan_id) AS n_timespans,
       min(snapshot_day) AS first_day, max(snapshot_day) AS last_day
FROM (
    SELECT *, 'security_id' AS field, security_id AS member_value FROM members
    WHERE security_id <> master_security
    UNION ALL
    SELECT *, 'stock_exchange_id', stock_exchange_id FROM members
    WHERE NOT list_contains(master_exchanges, stock_exchange_id)
)
GROUP BY ALL
