FROM fact_events_raw
WHERE event_date < DATE '2026-01-01' AND NOT (product IS NULL OR booking_location IS NULL)
