WITH master AS (
    SELECT entity_id AS security_id, * FROM ({{valid_attributes}}) WHERE entity_type = 'security'
), held AS (
    SELECT security_id FROM ({{described_members}})
    WHERE client_id = 3 AND snapshot_day = DATE '2026-09-16' AND fraction <> 0
      AND type IN ('Open', 'Rebalance', 'Fixing')
    INTERSECT SELECT entity_id FROM master_attributes WHERE entity_type = 'security'
), ours AS (
    SELECT DISTINCT *, '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$' AS padding FROM held
    NATURAL LEFT JOIN (SELECT security_id, string_value AS isin FROM master WHERE name = 'ISIN')
    NATURAL LEFT JOIN (SELECT security_id, int_value AS master_num FROM master WHERE name = 'EconomyId')
    NATURAL LEFT JOIN (
        SELECT security_id, string_value AS master_name FROM master WHERE name = 'EconomyName')
), stripped AS (
    SELECT security_id, regexp_replace(isin, padding, '', 'g') AS isin, master_num,
           regexp_replace(master_name, padding, '', 'g') AS master_name, fact_date,
           econ_num AS provider_num, regexp_replace(econ_name, padding, '', 'g') AS provider_name
    FROM ours LEFT JOIN (FROM ({{latest_sector_facts}}) WHERE NOT stale) USING (isin)
)
SELECT *, fact_date IS NOT NULL AND master_name IS NOT DISTINCT FROM provider_name AS name_match,
       coalesce(master_num = provider_num, false) AS num_match
FROM stripped
