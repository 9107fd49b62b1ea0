SELECT year_month, region, event_type, closed_count,
       CAST(days[(50 * closed_count + 99) // 100] AS DOUBLE) AS p50_days,
       CAST(days[(85 * closed_count + 99) // 100] AS DOUBLE) AS p85_days,
       CAST(days[(99 * closed_count + 99) // 100] AS DOUBLE) AS p99_days
FROM (
    SELECT year_month, region, event_type, count(*) AS closed_count,
           list_sort(list(close_date - event_date)) AS days
    FROM {events_by_month}
    WHERE status = 'Closed' AND close_date IS NOT NULL
    GROUP BY ALL
)
