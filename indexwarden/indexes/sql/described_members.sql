-- The member rows of known timespans, with their timespan and, if it has one, its client.
SELECT m.*, t.variation_id, t.config_id AS timespan_config, t.valid_from AS snapshot_day, t.type,
       v.client_id, v.client_name
FROM timespan_members m
JOIN index_timespans t USING (timespan_id)
LEFT JOIN index_variations v USING (variation_id)
