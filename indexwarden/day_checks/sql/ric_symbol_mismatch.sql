WITH master AS ({{valid_attributes}}), held AS (
    SELECT DISTINCT security_id, listing_id FROM ({{described_members}})
    WHERE type = 'Open' AND snapshot_day = DATE '2026-09-16' AND fraction <> 0
      AND security_id IN (SELECT security_id FROM listings WHERE security_type = 'Common Stock')
)
SELECT DISTINCT security_id, i.string_value AS isin, listing_id, r.string_value AS ric,
       r.provider_query_id, r.valid_from AS ric_valid_from, s.string_value AS symbol,
       s.valid_from AS symbol_valid_from
FROM held
JOIN master i ON i.entity_id = security_id AND i.entity_type = 'security' AND i.name = 'ISIN'
JOIN master r ON r.entity_id = listing_id AND r.entity_type = 'listing' AND r.name = 'RIC'
JOIN master s ON s.entity_id = listing_id AND s.entity_type = 'listing' AND s.name = 'ProviderSymbol'
WHERE s.provider_query_id = 56 AND (ric = symbol) IS NOT TRUE
