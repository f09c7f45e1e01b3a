WITH periods AS (
    SELECT DISTINCT entity_type, entity_id, name, provider_query_id, valid_from, valid_to
    FROM master_attributes WHERE valid_from <= valid_to
)
SELECT a.entity_type, a.entity_id, a.name, a.provider_query_id, a.valid_to + 1 AS gap_from,
       min(b.valid_from) - 1 AS gap_to, (gap_to - a.valid_to)::INT AS n_days
FROM periods a JOIN periods b USING (entity_type, entity_id, name)
WHERE a.provider_query_id IS NOT DISTINCT FROM b.provider_query_id AND b.valid_to > a.valid_to
GROUP BY a.entity_type, a.entity_id, a.name, a.provider_query_id, a.valid_to
HAVING n_days > 0
