WITH held AS (
    SELECT name, string_value AS identifier, entity_id, valid_from, valid_to FROM master_attributes
    WHERE (entity_type, name) IN (('security', 'ISIN'), ('listing', 'RIC'), ('listing', 'Sedol'))
      AND valid_from <= valid_to
), turning_days AS (
    SELECT DISTINCT name, identifier, unnest([valid_from, valid_to + 1]) AS day FROM held
), counted AS (
    SELECT name, identifier, day,
           count(DISTINCT entity_id) FILTER (day BETWEEN valid_from AND valid_to) AS n
    FROM turning_days JOIN held USING (name, identifier) GROUP BY ALL
), ended AS (
    SELECT *, min(if(n < 2, day - 1, NULL))
                  OVER (PARTITION BY name, identifier ORDER BY day DESC) AS shared_to
    FROM counted
)
SELECT name, identifier, min(day) AS shared_from, shared_to, max(n) AS peak_holders
FROM ended WHERE n >= 2 GROUP BY ALL
