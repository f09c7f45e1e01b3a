WITH amounts AS (
    SELECT action_id, dividend.currency AS currency,
           ['gross_distribution_rate', 'non_taxable_amount', 'pid', 'non_pid'] AS names,
           list_transform([dividend.gross_distribution_rate, dividend.non_taxable_amount,
                           dividend.pid, dividend.non_pid], lambda t: trim(t, ' ')) AS texts,
           list_transform(texts, lambda t: if(
               regexp_full_match(t, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                   AND isfinite(try_cast(t AS DOUBLE)),
               try_cast(t AS DOUBLE), NULL)) AS numbers
    FROM booked_actions WHERE dividend IS NOT NULL
)
SELECT action_id, numbers[1] AS gross_distribution_rate, numbers[2] AS non_taxable_amount,
       numbers[3] AS pid, numbers[4] AS non_pid, currency,
       coalesce(array_to_string(
           list_filter(names, lambda n, i: numbers[i] IS NULL AND texts[i] <> ''), ','), '')
           AS bad_fields
FROM amounts
