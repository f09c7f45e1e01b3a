WITH days AS (
    SELECT DISTINCT valid_from AS day FROM index_timespans WHERE type = 'Open'
), wanted AS (
    SELECT DISTINCT listing_id, snapshot_day, unnest(['RIC', 'Sedol', 'ExchangeTicker']) AS attribute
    FROM ({{described_members}}) WHERE type = 'Open' AND snapshot_day IS NOT NULL
), found AS (
    SELECT *, list(snapshot_day) OVER (PARTITION BY listing_id, attribute) AS found_on FROM wanted
    WHERE NOT EXISTS (
        FROM master_attributes
        WHERE entity_type = 'listing' AND entity_id = listing_id AND name = attribute
          AND string_value IS NOT NULL AND snapshot_day BETWEEN valid_from AND valid_to)
), resolved AS (
    SELECT *, (SELECT min(day) FROM days WHERE day > snapshot_day AND NOT list_contains(found_on, day))
                  AS resolved_on
    FROM found
)
SELECT listing_id, attribute, min(snapshot_day) AS opened_on, max(snapshot_day) AS last_seen,
       count(*)::INT AS n_runs, resolved_on
FROM resolved GROUP BY ALL
