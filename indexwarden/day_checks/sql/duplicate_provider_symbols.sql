SELECT string_value AS symbol, count(*) AS n_rows FROM master_attributes
WHERE entity_type = 'listing' AND name = 'ProviderSymbol' AND provider_query_id = 22
  AND valid_to > DATE '2026-09-16'
GROUP BY ALL HAVING n_rows > 1
