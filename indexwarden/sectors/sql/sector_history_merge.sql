WITH target AS (
    SELECT entity_id AS security_id, provider_query_id, int_value AS economy_id, valid_from, valid_to,
           coalesce(DATE '2026-09-16' BETWEEN valid_from AND valid_to, false) AS in_force
    FROM master_attributes WHERE entity_type = 'security' AND name = 'EconomyId'
), changes AS (
    SELECT security_id, last(econ_num ORDER BY fact_date, econ_num) AS economy_id
    FROM ({{master_sectors}}) JOIN sector_facts USING (isin)
    WHERE econ_num IS NOT NULL AND fact_date >= DATE '2026-09-12' GROUP BY security_id
    EXCEPT SELECT security_id, economy_id FROM target WHERE in_force
), marked AS (
    SELECT *, in_force AND security_id IN (SELECT security_id FROM changes) AS closes FROM target
)
SELECT security_id, provider_query_id, economy_id, valid_from,
       if(closes, DATE '2026-09-15', valid_to) AS valid_to
FROM marked WHERE NOT closes OR valid_from < DATE '2026-09-16'
UNION ALL
SELECT security_id, 1, economy_id, DATE '2026-09-16', coalesce(
    (SELECT min(valid_from) - 1 FROM target t
     WHERE t.security_id = c.security_id AND valid_from > DATE '2026-09-16'), DATE '9999-12-31')
FROM changes c
