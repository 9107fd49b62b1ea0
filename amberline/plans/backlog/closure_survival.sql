WITH incidents AS (
    SELECT severity, ifnull(close_date <= DATE '2025-12-31', false) AS closed,
           CAST(if(closed, close_date, DATE '2025-12-31') - event_date AS INT) AS duration_days
    FROM {events_clean}
    WHERE event_type = 'Incident' AND ifnull(close_date >= event_date, true)
),
steps AS (
    SELECT s.severity, s.duration_days, count(*) AS at_risk,
           count(*) FILTER (i.closed AND i.duration_days = s.duration_days) AS closed_count
    FROM (SELECT DISTINCT severity, duration_days FROM incidents WHERE closed) s
    JOIN incidents i ON i.severity IS NOT DISTINCT FROM s.severity AND i.duration_days >= s.duration_days
    GROUP BY ALL
)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY severity ORDER BY duration_days)
              AS still_open_share
FROM steps
