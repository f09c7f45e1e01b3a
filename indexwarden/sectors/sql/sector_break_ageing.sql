WITH facts AS (
    SELECT isin, fact_date, max(econ_num) AS code FROM sector_facts GROUP BY ALL HAVING code NOT NULL
), observations AS (
    SELECT DISTINCT i.entity_id AS security_id, isin, fact_date, EXISTS (
        FROM master_attributes e
        WHERE e.entity_type = 'security' AND e.name = 'EconomyId' AND e.entity_id = i.entity_id
          AND e.int_value = code AND fact_date BETWEEN e.valid_from AND e.valid_to) AS agrees
    FROM facts JOIN master_attributes i ON i.string_value = isin
    WHERE i.entity_type = 'security' AND i.name = 'ISIN'
      AND fact_date BETWEEN i.valid_from AND i.valid_to
), resolved AS (
    SELECT *, min(if(agrees, fact_date, NULL))
                  OVER (PARTITION BY security_id, isin ORDER BY fact_date DESC) AS resolved_on
    FROM observations
)
SELECT security_id, isin, min(fact_date) AS first_date, max(fact_date) AS last_date,
       count(*) AS n_observations, resolved_on
FROM resolved WHERE NOT agrees GROUP BY ALL
