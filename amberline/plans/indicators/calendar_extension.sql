WITH years(y) AS (
    SELECT year(event_date) FROM fact_events_raw
    UNION SELECT year(close_date) FROM fact_events_raw
    UNION SELECT year(due_date) FROM fact_events_raw
    UNION SELECT year(date) FROM fact_volume_daily
),
days(date) AS (
    SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE)
    FROM years
    EXCEPT SELECT date FROM dim_date
)
SELECT date, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       strftime(date, '%b') AS month_name, year(date) || 'Q' || quarter(date) AS quarter,
       CAST(week(date) AS INT) AS week
FROM days
