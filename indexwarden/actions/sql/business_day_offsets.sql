WITH days AS (
    SELECT unnest(generate_series(least(min(effective_date), DATE '2026-09-16') - 200,
                                  greatest(max(effective_date), DATE '2026-09-16') + 200,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM booked_actions
), business AS (
    SELECT day FROM days WHERE isodow(day) < 6
    EXCEPT SELECT holiday FROM static_data WHERE kind = 'holiday' AND calendar_id = 134
), placed AS (
    SELECT d AS effective_date,
           d IN (SELECT day FROM business) AS is_business_day,
           (SELECT max(day, 3)[3] FROM business WHERE day < d) AS minus_3,
           (SELECT min(day, 3)[3] FROM business WHERE day > d) AS plus_3,
           (SELECT max(day) FROM days WHERE day < d AND isodow(day) < 6) AS previous_weekday,
           ((SELECT count(*) FROM business WHERE day <= d)
            - (SELECT count(*) FROM business WHERE day <= DATE '2026-09-16'))::INT AS days_left
    FROM (SELECT DISTINCT effective_date AS d FROM booked_actions)
)
SELECT * FROM (SELECT action_id, effective_date FROM booked_actions)
LEFT JOIN placed USING (effective_date)
