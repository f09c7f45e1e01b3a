WITH flagged AS (
    SELECT 'missing_realtime_symbol' AS check_name, listing_id FROM ({{missing_realtime_symbol}})
    UNION SELECT 'missing_currency_override', listing_id FROM ({{missing_currency_override}})
    UNION SELECT 'ric_symbol_mismatch', listing_id FROM ({{ric_symbol_mismatch}})
), hits AS (
    SELECT client_id, check_name, listing_id, variation_id,
           count(DISTINCT variation_id) OVER (PARTITION BY client_id, check_name, listing_id) AS n
    FROM ({{described_members}}) JOIN flagged USING (listing_id)
    WHERE type = 'Open' AND snapshot_day = DATE '2026-09-16' AND fraction <> 0 AND client_id NOT NULL
)
SELECT client_id, check_name, count(DISTINCT listing_id) AS n_listings,
       count(DISTINCT variation_id) AS n_variations,
       first(listing_id ORDER BY n DESC, listing_id) AS top_listing_id
FROM hits GROUP BY ALL
