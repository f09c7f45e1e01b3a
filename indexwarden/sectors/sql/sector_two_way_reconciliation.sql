WITH ours AS (
    SELECT isin, count(DISTINCT security_id) AS n, min(code) AS master_min, max(code) AS master_max
    FROM ({{master_sectors}}) GROUP BY isin
)
SELECT isin, coalesce(n, 0) AS n_securities, master_min, master_max, fact_date,
       econ_num AS provider_num,
       CASE WHEN fact_date IS NULL THEN 'master_only' WHEN n IS NULL THEN 'provider_only'
            WHEN master_min IS NULL OR econ_num IS NULL THEN 'no_code'
            WHEN master_min = master_max AND master_max = econ_num THEN 'match'
            ELSE 'mismatch' END AS state
FROM ours FULL JOIN (FROM ({{latest_sector_facts}}) WHERE NOT stale) USING (isin)
