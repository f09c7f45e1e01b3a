SELECT timespan_id, snapshot_day, config_id, security_id, listing_id, fraction,
       (SELECT first(string_value ORDER BY valid_from DESC, string_value DESC) FROM master_attributes
        WHERE entity_type = 'security' AND name = 'ISIN' AND entity_id = security_id
          AND string_value IS NOT NULL AND snapshot_day BETWEEN valid_from AND valid_to) AS isin,
       (SELECT first(string_value ORDER BY valid_from DESC, string_value DESC) FROM master_attributes
        WHERE entity_type = 'listing' AND name = 'RIC' AND entity_id = listing_id
          AND string_value IS NOT NULL AND snapshot_day BETWEEN valid_from AND valid_to) AS ric
FROM ({{described_members}})
