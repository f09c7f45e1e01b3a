SELECT provider_event_id, confirmed_at, action_id,
       date_diff('microsecond', confirmed_at, booked_at) / 1e6 AS delay_seconds
FROM (
    SELECT DISTINCT provider_event_id, last_updated_at AS confirmed_at FROM provider_actions
    WHERE provider_id = 7 AND status_id = 2 AND last_updated_at IS NOT NULL
)
LEFT JOIN booked_actions ON provider_action_id = provider_event_id
    AND booked_at BETWEEN confirmed_at - INTERVAL 24 HOUR AND confirmed_at + INTERVAL 24 HOUR
