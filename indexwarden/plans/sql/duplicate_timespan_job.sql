WITH duplicates AS (
    SELECT if(type = 'Open', 'T', 'T-1') AS check_day, variation_id, valid_from, count(*) AS ct
    FROM index_timespans
    WHERE (type = 'Open' AND valid_from = DATE '2026-09-16' AND variation_id IS NOT NULL)
       OR (type = 'Close' AND valid_from = DATE '2026-09-15')
    GROUP BY ALL HAVING ct > 1
)
SELECT *, 'T: 16/09/2026 ' || if(bool_or(check_day = 'T') OVER (), 'T:CHECK', 'clear')
          || ' | T-1: 15/09/2026 ' || if(bool_or(check_day = 'T-1') OVER (), 'T-1:CHECK', 'clear')
              AS status
FROM duplicates
