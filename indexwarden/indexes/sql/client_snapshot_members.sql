SELECT client_id, security_id, count(DISTINCT listing_id) AS n_listings,
       count(DISTINCT variation_id) AS n_variations, bool_or(type = 'Open') AS in_open
FROM ({{described_members}})
WHERE snapshot_day = DATE '2026-09-16' AND type IN ('Open', 'Rebalance', 'Fixing') AND fraction <> 0
  AND client_id IS NOT NULL AND security_id IS NOT NULL
GROUP BY ALL
