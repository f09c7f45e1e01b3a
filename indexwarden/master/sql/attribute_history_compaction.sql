WITH periods AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY entity_id, entity_type, name, provider_query_id, string_value,
                                          int_value, bool_value, currency, stock_exchange_id) AS family
    FROM master_attributes WHERE valid_from <= valid_to
), starts AS (
    SELECT DISTINCT family, valid_from FROM periods a
    WHERE NOT EXISTS (FROM periods b WHERE a.family = b.family
                      AND a.valid_from - 1 BETWEEN b.valid_from AND b.valid_to)
)
SELECT entity_id, entity_type, name, provider_query_id, string_value, int_value, bool_value, currency,
       stock_exchange_id, s.valid_from, max(valid_to) AS valid_to, count(*) AS n_merged
FROM periods p ASOF JOIN starts s ON p.family = s.family AND p.valid_from >= s.valid_from
GROUP BY ALL
