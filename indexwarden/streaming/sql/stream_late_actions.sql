SELECT DISTINCT m.client_id, b.action_id, p.last_updated_at::DATE AS confirmed_on, b.security_id,
       b.effective_date
FROM provider_actions p
JOIN booked_actions b ON b.provider_action_id = p.provider_event_id
JOIN ({{described_members}}) m
    ON m.security_id = b.security_id AND m.snapshot_day = p.last_updated_at::DATE
WHERE p.provider_id = 7 AND p.status_id = 2 AND isodow(confirmed_on) < 6
  AND b.effective_date BETWEEN confirmed_on AND confirmed_on + if(isodow(confirmed_on) < 3, 3, 5)
  AND m.type = 'Open' AND m.fraction <> 0 AND m.client_id IS NOT NULL
