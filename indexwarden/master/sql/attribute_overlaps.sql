WITH periods AS MATERIALIZED (
    SELECT *, row_number() OVER () AS n
    FROM (SELECT DISTINCT * FROM master_attributes WHERE valid_from <= valid_to)
)
SELECT entity_type, entity_id, name, a.provider_query_id,
       greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to,
       (a.string_value, a.int_value, a.bool_value, a.currency, a.stock_exchange_id) IS DISTINCT FROM
       (b.string_value, b.int_value, b.bool_value, b.currency, b.stock_exchange_id) AS conflicting
FROM periods a JOIN periods b USING (entity_type, entity_id, name)
WHERE a.provider_query_id IS NOT DISTINCT FROM b.provider_query_id AND a.n < b.n
  AND overlap_from <= overlap_to
