SELECT entity_type, name, count(*) AS n_rows, count(*) - count(DISTINCT a) AS n_repeats,
       count(DISTINCT entity_id) AS n_entities, count(DISTINCT value) AS n_values,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       count(*) FILTER (valid_from IS NULL OR valid_to IS NULL OR valid_to < valid_from) AS n_bad_period,
       max(length(value))::INT AS max_length
FROM ({{attribute_texts}}) a GROUP BY entity_type, name
