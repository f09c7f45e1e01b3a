-- The master rows with their value as text.
SELECT *, coalesce(string_value, int_value::VARCHAR, bool_value::VARCHAR, currency,
                   stock_exchange_id::VARCHAR) AS value
FROM master_attributes
