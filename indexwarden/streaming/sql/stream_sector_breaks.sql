SELECT security_id, isin, fact_date, econ_num AS provider_num, max(code) AS master_num
FROM ({{master_sectors}}) JOIN ({{latest_sector_facts}}) USING (isin)
GROUP BY ALL HAVING bool_or(code = econ_num) IS NOT TRUE
