WITH wanted AS (
    SELECT DISTINCT client_id, snapshot_day, security_id, listing_id,
           unnest(['ISIN', 'Name', 'Country', 'RIC', 'Sedol', 'ExchangeTicker']) AS attribute
    FROM ({{described_members}})
    WHERE type = 'Open' AND client_id IS NOT NULL AND snapshot_day IS NOT NULL
), keyed AS (
    SELECT *, if(attribute IN ('ISIN', 'Name', 'Country'), 'security', 'listing') AS kind,
           if(kind = 'security', security_id, listing_id) AS id
    FROM wanted
), judged AS (
    SELECT *, NOT EXISTS (
        FROM master_attributes
        WHERE entity_type = kind AND entity_id = id AND name = attribute
          AND snapshot_day BETWEEN valid_from AND valid_to AND string_value IS NOT NULL
          AND (name <> 'Sedol' OR trim(string_value, ' ') <> '')) AS is_missing
    FROM keyed
)
SELECT client_id, snapshot_day, attribute, count(*) AS n_members,
       count(*) FILTER (is_missing) AS n_missing, 1 - n_missing / n_members AS complete_share
FROM judged GROUP BY client_id, snapshot_day, attribute
