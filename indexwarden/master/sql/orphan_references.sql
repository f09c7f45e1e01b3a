SELECT relation, missing_id, count(*) AS n_rows FROM (
    SELECT 'member_timespan' AS relation, timespan_id AS missing_id
    FROM timespan_members ANTI JOIN index_timespans USING (timespan_id)
    UNION ALL SELECT 'member_listing', listing_id
    FROM timespan_members ANTI JOIN listings USING (listing_id)
    UNION ALL SELECT 'config_listing', listing_id
    FROM config_listings ANTI JOIN listings USING (listing_id)
    UNION ALL SELECT 'member_security', security_id
    FROM timespan_members ANTI JOIN listings USING (security_id)
    UNION ALL SELECT 'action_security', security_id
    FROM booked_actions ANTI JOIN listings USING (security_id)
    UNION ALL SELECT 'timespan_variation', variation_id
    FROM index_timespans ANTI JOIN index_variations USING (variation_id)
    UNION ALL SELECT 'attribute_listing', entity_id
    FROM master_attributes ANTI JOIN listings ON entity_id = listing_id WHERE entity_type = 'listing'
)
WHERE missing_id IS NOT NULL GROUP BY ALL
