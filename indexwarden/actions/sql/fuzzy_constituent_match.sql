-- DuckDB's levenshtein counts bytes, so each code point in use is first mapped to a single byte.
WITH wanted AS (
    SELECT DISTINCT constituent_name, lower(constituent_name) AS text FROM ({{action_file_ingest}})
    WHERE problem IS NULL AND isin IS NULL AND constituent_name IS NOT NULL
), known AS (
    SELECT entity_id AS security_id, lower(string_value) AS text FROM ({{valid_attributes}})
    WHERE entity_type = 'security' AND name = 'Name' AND string_value IS NOT NULL
), letters AS (
    SELECT DISTINCT unnest(string_split(text, '')) AS letter
    FROM (SELECT text FROM wanted UNION SELECT text FROM known) WHERE text <> ''
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS used, string_agg(chr(n), '' ORDER BY n) AS bytes
    FROM (SELECT letter, (row_number() OVER ())::INT AS n FROM letters)
), w AS MATERIALIZED (
    SELECT constituent_name, translate(text, used, bytes) AS text FROM wanted, alphabet
), k AS MATERIALIZED (
    SELECT security_id, translate(text, used, bytes) AS text FROM known, alphabet
)
SELECT constituent_name, security_id, min(levenshtein(w.text, k.text))::INT AS distance
FROM w JOIN k ON abs(strlen(w.text) - strlen(k.text)) <= 2 AND levenshtein(w.text, k.text) <= 2
GROUP BY ALL
