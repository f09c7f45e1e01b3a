WITH used AS (
    SELECT variation_id, valid_from AS day, type, max(timespan_id) AS timespan_id
    FROM index_timespans GROUP BY ALL
), pairs AS (
    SELECT variation_id, o.day AS snapshot_day, o.timespan_id AS open_id, c.timespan_id AS close_id
    FROM used o JOIN used c USING (variation_id)
    WHERE o.type = 'Open' AND c.type = 'Close'
      AND c.day = o.day - CASE isodow(o.day) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END
), weights AS (
    SELECT timespan_id, listing_id, max(fraction) AS weight FROM timespan_members
    WHERE fraction <> 0 GROUP BY ALL
)
SELECT variation_id, snapshot_day, listing_id,
       CASE WHEN c.weight IS NULL THEN 'added' WHEN o.weight IS NULL THEN 'removed'
            ELSE 'reweighted' END AS change,
       c.weight AS close_fraction, o.weight AS open_fraction
FROM (FROM pairs JOIN weights ON timespan_id = open_id) o
FULL JOIN (FROM pairs JOIN weights ON timespan_id = close_id) c
    USING (variation_id, snapshot_day, listing_id)
WHERE o.weight IS DISTINCT FROM c.weight
