SELECT make_date(year(e.event_date), month(e.event_date), 1) AS year_month, e.source_system,
       count(DISTINCT e.event_id) AS event_count,
       count(*) FILTER (issue = 'Missing BookingLocation') AS missing_location,
       count(*) FILTER (issue = 'Missing Product') AS missing_product,
       count(*) FILTER (issue = 'Future EventDate') AS future_date,
       count(*) FILTER (issue = 'Negative Amount') AS negative_amount,
       count(*) FILTER (issue = 'Missing Mandatory Fields') AS missing_fields,
       count(DISTINCT i.event_id) AS failing_events,
       count(DISTINCT i.event_id) / count(DISTINCT e.event_id) AS failing_share
FROM fact_events_raw e LEFT JOIN {dq_issues_long} i ON i.event_id = e.event_id
GROUP BY ALL
