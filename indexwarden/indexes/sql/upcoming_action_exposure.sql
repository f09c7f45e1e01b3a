WITH used AS (
    SELECT variation_id, max(timespan_id) AS timespan_id FROM index_timespans
    WHERE type = 'Open' AND valid_from = DATE '2026-09-16' AND variation_id IS NOT NULL GROUP BY ALL
), weights AS (
    SELECT variation_id, timespan_id, listing_id, max(abs(fraction)) AS weight,
           count(action_id) > 0 AS affected
    FROM used JOIN timespan_members m USING (timespan_id)
    LEFT JOIN booked_actions b ON b.security_id = m.security_id
        AND effective_date BETWEEN DATE '2026-09-16' AND DATE '2026-09-21'
    WHERE fraction <> 0 GROUP BY ALL
)
SELECT variation_id, timespan_id, count(*) AS n_listings, count(*) FILTER (affected) AS n_affected,
       sum(if(affected, weight, 0)) / sum(weight) AS affected_share
FROM weights GROUP BY ALL
