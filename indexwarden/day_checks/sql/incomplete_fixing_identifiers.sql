WITH texts AS (
    SELECT entity_type || '.' || name AS name, entity_id AS id, string_value AS value
    FROM ({{valid_attributes}})
), members AS (
    SELECT DISTINCT m.client_name, m.listing_id, security_id, l.issuer_id
    FROM ({{described_members}}) m JOIN listings l USING (security_id)
    WHERE type = 'Fixing' AND snapshot_day >= DATE '2026-07-01' AND client_id IN (9, 12, 20, 31, 32)
      AND variation_id NOT IN (1441, 2039, 2152) AND security_type = 'Common Stock'
), wide AS (
    SELECT * FROM members
    NATURAL LEFT JOIN (
        SELECT id AS issuer_id, value AS company_id FROM texts WHERE name = 'issuer.CompanyId')
    NATURAL LEFT JOIN (
        SELECT id AS issuer_id, value AS country_of_classification FROM texts
        WHERE name = 'issuer.CountryOfClassification')
    NATURAL LEFT JOIN (
        SELECT id AS issuer_id, value AS country_of_domicile FROM texts
        WHERE name = 'issuer.CountryOfDomicile')
    NATURAL LEFT JOIN (
        SELECT id AS issuer_id, value AS market_segment FROM texts WHERE name = 'issuer.MarketSegment')
    NATURAL LEFT JOIN (SELECT id AS issuer_id, value AS region FROM texts WHERE name = 'issuer.Region')
    NATURAL LEFT JOIN (
        SELECT id AS security_id, value AS house_name FROM texts WHERE name = 'security.HouseName')
    NATURAL LEFT JOIN (
        SELECT id AS listing_id, value AS share_class_id FROM texts WHERE name = 'listing.ShareClassId')
    NATURAL LEFT JOIN (
        SELECT id AS security_id, value AS industry_code FROM texts
        WHERE name = 'security.IndustryCode')
    NATURAL LEFT JOIN ({{listing_identifiers}})
    WHERE stock_exchange_id IS NULL OR stock_exchange_id NOT IN (174, 180)
)
SELECT * FROM wide
EXCEPT
SELECT * FROM wide WHERE COLUMNS(* EXCLUDE (house_symbol, client_name)) IS NOT NULL
