SELECT name, string_value AS identifier, count(*) AS n_estimate,
       (sum(count(*)) OVER (PARTITION BY name))::BIGINT AS n_total
FROM master_attributes
WHERE string_value IS NOT NULL AND name IN (
    'ISIN', 'Sedol', 'RIC', 'TerminalTicker', 'ProviderSymbol', 'ShareClassId', 'CompanyId')
GROUP BY name, string_value
QUALIFY n_estimate * 1000 > n_total
