WITH candidates AS (
    SELECT listing_id, price_type, list_distinct(list(currency_to)) AS currencies
    FROM ({{missing_currency_override}}) GROUP BY ALL
), counted AS (
    SELECT *, if(listing_currency_override IS NULL, len(currencies), 0) AS n
    FROM config_listings LEFT JOIN candidates USING (listing_id, price_type)
)
SELECT config_id, listing_id, price_type, provider_query_id,
       if(n = 1, currencies[1], listing_currency_override) AS listing_currency_override,
       CASE WHEN n = 1 THEN 'filled' WHEN n > 1 THEN 'ambiguous' ELSE 'unchanged' END AS outcome
FROM counted
