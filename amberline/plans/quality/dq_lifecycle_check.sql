SELECT event_id, issue, event_type, event_date, close_date, status
FROM (
    SELECT *, unnest([
        if(event_date IS NULL, 'no_event_date', NULL),
        if(close_date < event_date, 'closed_before_start', NULL),
        if(status = 'Closed' AND close_date IS NULL, 'closed_without_date', NULL),
        if(close_date IS NOT NULL AND ifnull(status != 'Closed', true), 'dated_but_not_closed', NULL)
    ]) AS issue
    FROM fact_events_raw
)
WHERE issue IS NOT NULL
