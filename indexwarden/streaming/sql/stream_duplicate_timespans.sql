SELECT variation_id, valid_from AS snapshot_day, type AS snapshot_type, count(*) AS ct,
       min(timespan_id) AS first_timespan_id, max(timespan_id) AS last_timespan_id
FROM index_timespans
WHERE valid_from IS NOT NULL AND (type = 'Close' OR (type = 'Open' AND variation_id IS NOT NULL))
GROUP BY ALL HAVING ct > 1
