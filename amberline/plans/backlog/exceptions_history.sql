WITH days AS (
    SELECT month_end AS day FROM {month_ends}
    UNION SELECT last_day(month_end - 31) FROM {month_ends}
),
listed AS {exceptions_on_days}
SELECT month_end, e.region, e.booking_location, e.team, e.product,
       count(*) AS exception_count, count(*) - count(earlier.event_id) AS new_count,
       count(*) FILTER (e.over_sla) AS over_sla_count,
       count(*) FILTER (e.high_severity) AS high_severity_count,
       count(*) FILTER (e.overdue_task) AS overdue_task_count,
       count(*) FILTER (e.missing_fields) AS missing_fields_count,
       count(*) FILTER (e.high_amount) AS high_amount_count
FROM listed e
JOIN {month_ends} ON month_end = e.day
LEFT JOIN listed earlier ON earlier.event_id = e.event_id AND earlier.day = last_day(e.day - 31)
GROUP BY ALL
