WITH sets AS (
    SELECT entity_type, entity_id, name, provider_query_id,
           list_sort(list_distinct(list(
               if(DATE '2026-09-15' BETWEEN valid_from AND valid_to, value, NULL)))) AS old_values,
           list_sort(list_distinct(list(
               if(DATE '2026-09-16' BETWEEN valid_from AND valid_to, value, NULL)))) AS new_values
    FROM ({{attribute_texts}}) GROUP BY ALL
)
SELECT entity_type, entity_id, name, provider_query_id,
       CASE WHEN len(old_values) = 0 THEN 'added' WHEN len(new_values) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       old_values, new_values
FROM sets WHERE old_values <> new_values
