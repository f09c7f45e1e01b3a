WITH removed AS (
    SELECT timespan_id, variation_id, valid_from AS snapshot_day, type AS snapshot_type,
           max(timespan_id) OVER (PARTITION BY variation_id, valid_from, type) AS kept_timespan_id
    FROM index_timespans
    WHERE type IN ('Open', 'Close') AND variation_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY timespan_id < kept_timespan_id
)
SELECT r.*, count(m.listing_id) AS n_member_rows,
       count(DISTINCT m.listing_id) FILTER (k.listing_id IS NULL) AS n_listings_lost
FROM removed r
LEFT JOIN timespan_members m USING (timespan_id)
LEFT JOIN (SELECT DISTINCT timespan_id, listing_id FROM timespan_members) k
    ON k.timespan_id = r.kept_timespan_id AND k.listing_id = m.listing_id
GROUP BY ALL
