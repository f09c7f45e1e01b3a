SELECT provider_id, provider_event_id, isin, status_id, last_updated_at,
       min(if(status_id = 2, last_updated_at, NULL))
           OVER (PARTITION BY provider_id, provider_event_id) AS first_confirmed_at
FROM provider_actions
QUALIFY row_number() OVER (
    PARTITION BY provider_id, provider_event_id
    ORDER BY last_updated_at DESC NULLS LAST, status_id DESC NULLS LAST, isin DESC NULLS LAST) = 1
