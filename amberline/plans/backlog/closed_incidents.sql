SELECT *, date_diff('day', event_date, close_date) AS days,
       CAST(date_trunc('month', greatest(event_date, close_date)) AS DATE) AS known_month
FROM {events_by_month}
WHERE days IS NOT NULL AND event_type = 'Incident' AND status = 'Closed'
