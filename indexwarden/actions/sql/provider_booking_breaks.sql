SELECT * FROM (
    SELECT provider_event_id, isin, status_id, last_updated_at, count(action_id) AS n_bookings,
           CASE WHEN status_id = 2 AND n_bookings = 0 THEN 'not_booked'
                WHEN status_id = 2 AND n_bookings > 1 THEN 'booked_twice'
                WHEN status_id = 3 AND n_bookings > 0 THEN 'cancelled_but_booked' END AS problem
    FROM ({{provider_action_upsert}})
    LEFT JOIN booked_actions ON provider_action_id = provider_event_id
    WHERE provider_id = 7
    GROUP BY provider_event_id, isin, status_id, last_updated_at
)
WHERE problem IS NOT NULL
