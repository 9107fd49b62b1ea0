SELECT booking_location, team,
       CAST(row_number() OVER (queue ORDER BY reason_count DESC, age_days DESC, event_id) AS INT)
           AS queue_position,
       count(*) OVER queue AS queue_length, event_id, event_type, severity, age_days, reason_count
FROM (
    SELECT *, over_sla::INT + high_severity::INT + overdue_task::INT + missing_fields::INT
                  + high_amount::INT AS reason_count
    FROM {exceptions}
)
WINDOW queue AS (PARTITION BY booking_location, team)
QUALIFY queue_position <= 10
