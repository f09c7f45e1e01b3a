WITH RECURSIVE held AS (
    SELECT security_id, name, string_value FROM master_attributes
    JOIN listings ON entity_id = security_id WHERE entity_type = 'security' AND name = 'ISIN'
    UNION
    SELECT security_id, name, string_value FROM master_attributes
    JOIN listings ON entity_id = listing_id WHERE entity_type = 'listing' AND name = 'Sedol'
), links AS (
    SELECT DISTINCT a.security_id AS one, b.security_id AS other
    FROM held a JOIN held b USING (name, string_value)
    WHERE trim(string_value, ' ') <> '' AND string_value <> 'N/A'
), reach AS (
    SELECT security_id, security_id AS reached FROM listings
    UNION
    SELECT security_id, other FROM reach JOIN links ON one = reached
)
SELECT security_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reach GROUP BY ALL
