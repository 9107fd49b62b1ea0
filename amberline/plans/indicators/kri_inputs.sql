-- One row for each event, month and KRI that it feeds, with what it adds to the numerator.
WITH begun AS {events_by_month},
still_open AS {open_events},
counted_types(event_type, kri_id) AS (
    VALUES ('Incident', 'KRI_01'), ('Complaint', 'KRI_03'), ('Processing Error', 'KRI_05'),
           ('High-Risk Transaction', 'KRI_09'), ('Reconciliation Break', 'KRI_10'),
           ('Limit Breach', 'KRI_11'), ('Data Quality Issue', 'KRI_12')
),
inputs(event_id, day, kri_id, amount) AS (
    SELECT event_id, event_date, kri_id, 1 FROM begun JOIN counted_types USING (event_type)
    UNION ALL
    SELECT event_id, event_date, 'KRI_04', is_substantiated FROM begun
    WHERE event_type = 'Complaint' AND is_substantiated != 0
    UNION ALL
    SELECT event_id, event_date, 'KRI_13', date_diff('day', event_date, close_date) AS days FROM begun
    WHERE days IS NOT NULL AND event_type = 'Incident' AND status = 'Closed'
    UNION ALL
    SELECT event_id, month_end, 'KRI_02', 1 FROM still_open
    WHERE event_type = 'Incident' AND age_days > 30
    UNION ALL
    SELECT event_id, month_end, 'KRI_06', 1 FROM still_open WHERE age_days > sla_days
    UNION ALL
    SELECT event_id, month_end, 'KRI_07', 1 FROM still_open
    WHERE event_type = 'Overdue Task' AND due_date < month_end
    UNION ALL
    SELECT event_id, month_end, 'KRI_08', 1 FROM still_open
    WHERE event_type = 'KYC Review Overdue' AND due_date < month_end
)
SELECT make_date(year(day), month(day), 1) AS year_month, kri_id, amount, events.*
FROM inputs JOIN {events_clean} AS events USING (event_id)
