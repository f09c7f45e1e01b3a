SELECT *, false AS inserted FROM config_listings
UNION ALL
SELECT config_id, listing_id, price_type, provider_query_id, currency_override, true
FROM ({{missing_realtime_config}}) WHERE config_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY config_id, listing_id
                           ORDER BY provider_query_id DESC, currency_override DESC NULLS LAST) = 1
