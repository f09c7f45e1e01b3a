SELECT isin, fact_date, econ_num, econ_name, fact_date < DATE '2026-09-12' AS stale,
       count(DISTINCT econ_num) OVER (PARTITION BY isin, fact_date) > 1 AS conflicting
FROM sector_facts WHERE isin IS NOT NULL AND fact_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY isin ORDER BY fact_date DESC, econ_num DESC NULLS LAST, econ_name DESC NULLS LAST) = 1
