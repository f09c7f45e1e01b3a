WITH RECURSIVE links AS (
    SELECT security_id, successor_id FROM booked_actions
    WHERE effective_date IS NOT NULL AND successor_id <> security_id
    QUALIFY row_number() OVER (
        PARTITION BY security_id ORDER BY effective_date DESC, action_id DESC) = 1
), walks AS (
    SELECT security_id, [security_id] AS passed, successor_id AS reached FROM links
    UNION ALL
    SELECT w.security_id, list_append(w.passed, w.reached), l.successor_id
    FROM walks w JOIN links l ON l.security_id = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
)
SELECT security_id, successor_id, reached AS final_id, len(passed) AS n_steps,
       reached IS NULL AS loops
FROM links
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT security_id FROM links)) USING (security_id)
