SELECT event_id, min(event_id) OVER copies AS first_event_id, count(*) OVER copies AS copy_count,
       count(DISTINCT source_system) OVER copies AS system_count
FROM fact_events_raw
WINDOW copies AS (
    PARTITION BY event_type, event_date, close_date, status, booking_location, region, team, product,
                 severity, root_cause, amount_chf, is_repeat, mandatory_fields_missing_count, sla_days,
                 due_date, is_substantiated, client_segment)
QUALIFY copy_count > 1
