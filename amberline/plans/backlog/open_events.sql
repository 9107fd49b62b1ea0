SELECT month_end, region, booking_location, team, product, event_type, event_id,
       CAST(date_diff('day', event_date, month_end) AS INT) AS age_days, sla_days, due_date
FROM {events_clean}
JOIN {month_ends} ON month_end BETWEEN event_date AND ifnull(close_date - 1, DATE 'infinity')
